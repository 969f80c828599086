WITH positions AS (
    SELECT
        selection_source,
        n_final_result_list_backend_result_count AS results_shown,
        n_selection_index AS landing_position,
        count(*) AS landings
    FROM box_rows
    WHERE selection_type IN ('click', 'enter') AND results_shown >= 0 AND landing_position >= 0
    GROUP BY ALL
)
SELECT
    *,
    landings / sum(landings) OVER result_list AS share,
    sum(landings) OVER (result_list ORDER BY landing_position) / sum(landings) OVER result_list AS cumulative_share
FROM positions
WINDOW result_list AS (PARTITION BY selection_source, results_shown)

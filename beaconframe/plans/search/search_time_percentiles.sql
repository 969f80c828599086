WITH times AS (
    SELECT 'selection_time' AS measure, entry_point, n_selection_time AS ms FROM box_rows
    UNION ALL
    SELECT 'final_result_list_show_time', entry_point, n_final_result_list_show_time FROM box_rows
)
SELECT
    measure,
    entry_point,
    value_count,
    ascending[ceil(50 * value_count / 100)::BIGINT] AS p50,
    ascending[ceil(90 * value_count / 100)::BIGINT] AS p90,
    ascending[ceil(99 * value_count / 100)::BIGINT] AS p99,
    ascending[-1] AS max_ms
FROM (
    SELECT measure, entry_point, count(*) AS value_count, list(ms ORDER BY ms) AS ascending
    FROM times
    WHERE ms >= 0
    GROUP BY ALL
)

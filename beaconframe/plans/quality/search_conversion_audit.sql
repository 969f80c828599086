WITH converted(column_name, is_flag) AS (
    VALUES
        ('final_result_list_backend_result_count', FALSE), ('selection_query_length', FALSE),
        ('selection_index', FALSE), ('total_signal_count', FALSE), ('selection_time', FALSE),
        ('final_result_list_show_time', FALSE),
        ('final_result_list_contains_history', TRUE), ('selection_element', TRUE)
),
texts AS (
    SELECT column_name, cell, count(*) AS cells
    FROM (SELECT coalesce(COLUMNS('.*'), '') AS "\0" FROM search_export) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
),
assessed AS (
    SELECT *, cell <> '' AND CASE
        WHEN is_flag THEN lower(trim(cell, ' ')) IN ('false', '0', '')
        ELSE try_cast(regexp_extract(cell, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) IS NULL
    END AS suspect
    FROM converted
    LEFT JOIN texts USING (column_name)
)
SELECT
    column_name,
    coalesce(sum(cells) FILTER (cell = ''), 0)::BIGINT AS empty_cells,
    coalesce(sum(cells) FILTER (suspect), 0)::BIGINT AS suspect_cells,
    coalesce(sum(cells) FILTER (cell <> '' AND NOT suspect), 0)::BIGINT AS good_cells,
    first(cell ORDER BY cells DESC, cell) FILTER (suspect) AS top_suspect
FROM assessed
GROUP BY column_name

WITH specs AS (
    FROM column_specs WHERE value_type IN ('string', 'long', 'boolean')
), numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS upload, * FROM uploads WHERE app_name = 'Browser'
), matches AS (
    SELECT upload, submission_date, specs.*, json_extract(ping, '/' || field_path) AS cell
    FROM specs
    JOIN numbered ON numbered.doc_type = specs.doc_type AND test = test_name
    QUALIFY spec_id = min(spec_id) OVER (PARTITION BY upload, table_name, column_name)
)
SELECT
    table_name,
    column_name,
    submission_date AS submission,
    CASE
        WHEN value_type = 'string' THEN cell ->> '$'
        WHEN value_type = 'boolean' AND json_type(cell) = 'BOOLEAN' THEN cell ->> '$'
        WHEN value_type = 'long' AND json_type(cell) IN ('BIGINT', 'UBIGINT')
            THEN try_cast(cell ->> '$' AS BIGINT)::VARCHAR
    END AS cell_text,
    count(*) AS cells
FROM (SELECT DISTINCT table_name, upload, submission_date FROM matches)
JOIN (SELECT DISTINCT table_name, column_name FROM specs) USING (table_name)
LEFT JOIN matches USING (table_name, column_name, upload, submission_date)
GROUP BY ALL

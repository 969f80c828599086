WITH RECURSIVE nodes AS (
    SELECT table_name, submission_date, NULL::VARCHAR AS field_path, 'OBJECT' AS node_type, ping AS node
    FROM uploads
    JOIN (SELECT DISTINCT table_name, doc_type, test_name AS test FROM column_specs) USING (doc_type, test)
    WHERE app_name = 'Browser'
    UNION ALL
    SELECT table_name, submission_date, concat_ws('/', field_path, member.key), member.type, member.value
    FROM (FROM nodes WHERE node_type = 'OBJECT'), json_each(node) AS member
),
sent AS (
    SELECT
        table_name,
        field_path,
        submission_date,
        CASE
            WHEN node_type = 'VARCHAR' THEN 'string'
            WHEN node_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'long'
            WHEN node_type = 'BOOLEAN' THEN 'boolean'
        END AS fitting_type
    FROM nodes
    WHERE node_type <> 'NULL'
)
SELECT
    table_name,
    column_name,
    field_path,
    value_type,
    count(*) FILTER (fitting_type = value_type) AS filled_pings,
    count(submission_date) - filled_pings AS mistyped_pings,
    min(submission_date) AS first_day,
    CASE WHEN mistyped_pings > 0 THEN 'mistyped' WHEN filled_pings = 0 THEN 'never_filled' ELSE 'ok' END AS status
FROM column_specs
LEFT JOIN sent USING (table_name, field_path)
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT table_name, NULL, field_path, fitting_type, count(*), 0, min(submission_date), 'undeclared'
FROM sent
ANTI JOIN column_specs USING (table_name, field_path)
WHERE fitting_type IS NOT NULL AND NOT starts_with(field_path, 'environment/addons/activeAddons/')
GROUP BY table_name, field_path, fitting_type

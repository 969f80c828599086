WITH RECURSIVE nodes AS (
    SELECT doc_type, test, submission_date, NULL::VARCHAR AS field_path, 'OBJECT' AS node_type, ping AS node
    FROM uploads
    WHERE readable
    UNION ALL
    SELECT doc_type, test, submission_date, concat_ws('/', field_path, member.key), member.type, member.value
    FROM (
        FROM nodes WHERE node_type = 'OBJECT' AND field_path IS DISTINCT FROM 'environment/addons/activeAddons'
    ), json_each(node) AS member
)
SELECT
    doc_type,
    test,
    field_path,
    CASE
        WHEN node_type = 'VARCHAR' THEN 'string'
        WHEN node_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(node_type)
    END AS json_type,
    count(*) AS ping_count,
    min(submission_date) AS first_day,
    max(submission_date) AS last_day
FROM nodes
WHERE field_path IS NOT NULL
GROUP BY ALL

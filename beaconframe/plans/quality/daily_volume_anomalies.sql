WITH calendar AS (
    SELECT day::DATE AS day, unnest(['addon', 'experiment', 'container']) AS kind
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM uploads)
),
volumes AS (
    SELECT kind, day, count(document_id) AS ping_count FROM calendar LEFT JOIN uploads USING (kind, day) GROUP BY ALL
),
compared AS (
    SELECT
        kind,
        strftime(day, '%Y%m%d') AS date,
        ping_count,
        CASE WHEN count(*) OVER week = 7 THEN (median(ping_count) OVER week)::BIGINT END AS baseline
    FROM volumes
    WINDOW week AS (PARTITION BY kind ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE
    WHEN baseline IS NULL THEN NULL
    WHEN ping_count < baseline / 2 THEN 'low'
    WHEN ping_count > baseline * 2 THEN 'high'
    ELSE 'normal'
END AS status
FROM compared

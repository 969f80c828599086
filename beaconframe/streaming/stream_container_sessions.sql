WITH timely AS (
    SELECT uuid, created, event, created > lag(created) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM container_pings
    WHERE uuid IS NOT NULL AND created BETWEEN stored_at - INTERVAL 24 HOUR AND stored_at
    WINDOW in_order AS (PARTITION BY uuid ORDER BY created)
)
SELECT
    uuid,
    min(created) AS started_at,
    max(created) AS ended_at,
    count(*) AS ping_count,
    count(*) FILTER (event = 'open-tab') AS tabs_opened
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY uuid ORDER BY created) AS pauses FROM timely)
GROUP BY uuid, pauses

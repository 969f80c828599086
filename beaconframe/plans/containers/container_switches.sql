WITH openings AS (
    SELECT DISTINCT uuid, created, integers['userContextId'] AS to_container
    FROM container_pings
    WHERE event = 'open-tab' AND uuid IS NOT NULL AND created IS NOT NULL AND to_container IS NOT NULL
),
neighbours AS (
    SELECT uuid, to_container, lag(to_container) OVER in_order AS from_container
    FROM openings
    WINDOW in_order AS (PARTITION BY uuid ORDER BY created, to_container)
    QUALIFY created <= lag(created) OVER in_order + INTERVAL 30 MINUTE
)
SELECT
    from_container,
    to_container,
    count(*) AS moves,
    count(DISTINCT uuid) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_container) AS share
FROM neighbours
GROUP BY from_container, to_container

WITH users AS (
    SELECT
        event,
        payload ->> '$.eventSource' AS event_source,
        uuid,
        count(*) AS sent,
        count(DISTINCT submission_date) AS days
    FROM container_pings
    GROUP BY ALL
)
SELECT
    event,
    event_source,
    sum(sent)::BIGINT AS ping_count,
    count(uuid) AS user_count,
    count(uuid) FILTER (days >= 2) AS returning_users,
    user_count / (SELECT nullif(count(DISTINCT uuid), 0) FROM container_pings) AS reach
FROM users
GROUP BY event, event_source

SELECT
    channel,
    os,
    enrolled,
    grouping(channel, os, enrolled)::INTEGER AS rolled_up,
    count(*) AS subsessions,
    count(DISTINCT client_id) AS client_count,
    sum(seconds)::BIGINT / 3600 AS session_hours,
    sum(searches)::BIGINT AS searches,
    count(*) FILTER (is_default_browser) AS default_rows
FROM (
    SELECT s.*, normalized_channel AS channel, e.client_id IS NOT NULL AS enrolled
    FROM sessions s
    LEFT JOIN enrolled_clients e ON e.client_id = s.client_id
)
GROUP BY CUBE (channel, os, enrolled)
HAVING count(*) > 0

SELECT
    client_id,
    first(event ORDER BY created DESC, event) AS state,
    max(created) AS reported_at,
    min(created) FILTER (event = 'enabled') AS first_enabled_at,
    count(*) AS reports
FROM addon_pings
WHERE event IN ('enabled', 'disabled') AND client_id IS NOT NULL AND created IS NOT NULL
GROUP BY client_id

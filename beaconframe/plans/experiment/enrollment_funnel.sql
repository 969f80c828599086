WITH starts AS (
    SELECT client_id, min(created) AS started_at
    FROM addon_pings
    WHERE event = 'enabled' AND client_id IS NOT NULL AND created IS NOT NULL
    GROUP BY ALL
),
installs AS (
    SELECT client_id, min(created) AS installed_at
    FROM starts JOIN experiment_pings USING (client_id)
    WHERE event = 'partnerInstalled' AND created >= started_at
    GROUP BY ALL
),
activations AS (
    SELECT client_id, min(created) AS activated_at
    FROM installs JOIN experiment_pings USING (client_id)
    WHERE event = 'partnerEnabled' AND created >= installed_at
    GROUP BY ALL
),
visits AS (
    SELECT client_id, min(created) AS visited_at
    FROM activations JOIN experiment_pings USING (client_id)
    WHERE event = 'resultVisited' AND created >= activated_at
    GROUP BY ALL
)
SELECT
    strftime(started_at, '%Y%m%d') AS start_day,
    count(*) AS started,
    count(installed_at) AS installed,
    count(activated_at) AS activated,
    count(visited_at) AS visited
FROM starts
LEFT JOIN installs USING (client_id)
LEFT JOIN activations USING (client_id)
LEFT JOIN visits USING (client_id)
GROUP BY ALL

SELECT
    client_id,
    payload ->> '$.sessionId' AS session_id,
    count(*) AS ping_count,
    count(DISTINCT payload ->> '$.subsessionId') AS subsessions,
    min(created) AS started_at,
    max(created) AS ended_at,
    count(*) FILTER (event = 'engineVisited') AS engine_visits,
    count(*) FILTER (event = 'resultVisited') AS result_visits,
    list_sort(list_distinct(list(payload ->> '$.contentSearch'))) AS engines
FROM experiment_pings
WHERE client_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY ALL

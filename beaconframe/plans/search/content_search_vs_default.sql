WITH visits AS (
    SELECT
        client_id,
        payload ->> '$.contentSearch' AS content_search_engine,
        (
            SELECT default_search_engine
            FROM dated_sessions s
            WHERE s.client_id = e.client_id AND default_search_engine IS NOT NULL AND s.day BETWEEN e.day - 14 AND e.day
            ORDER BY s.day DESC, s.stored_at DESC, default_search_engine
            LIMIT 1
        ) AS search_default
    FROM experiment_pings e
    WHERE client_id IS NOT NULL AND content_search_engine IS NOT NULL AND day IS NOT NULL
)
SELECT
    search_default,
    content_search_engine,
    count(*) AS ping_count,
    count(DISTINCT client_id) AS client_count,
    count(*) / sum(count(*)) OVER (PARTITION BY search_default) AS share
FROM visits
GROUP BY search_default, content_search_engine

WITH defaults AS (
    SELECT
        client_id,
        day,
        first(default_search_engine ORDER BY stored_at DESC, default_search_engine) AS to_engine,
        lag(to_engine) OVER (PARTITION BY client_id ORDER BY day) AS from_engine
    FROM dated_sessions
    WHERE default_search_engine IS NOT NULL
    GROUP BY client_id, day
)
SELECT
    from_engine,
    to_engine,
    count(*) AS switches,
    count(DISTINCT client_id) AS client_count,
    count(*) FILTER (day BETWEEN first_use AND first_use + 13) AS after_enrollment
FROM defaults
LEFT JOIN participants USING (client_id)
WHERE from_engine <> to_engine
GROUP BY ALL

WITH states AS (
    SELECT client_id, stored_at, min(event) AS reported
    FROM addon_pings
    WHERE event IN ('enabled', 'disabled')
    GROUP BY ALL
)
SELECT
    submission_date_s3,
    coalesce(reported, 'none') AS state,
    count(*) AS subsessions,
    count(DISTINCT client_id) AS client_count,
    sum(seconds)::BIGINT / 3600 AS session_hours,
    sum(searches)::BIGINT AS searches
FROM (FROM sessions WHERE client_id IS NOT NULL)
ASOF LEFT JOIN states USING (client_id, stored_at)
GROUP BY ALL

WITH days AS (
    SELECT client_id, count(*) AS day_rows, sum(seconds) > 86400 OR count(DISTINCT os) > 1 AS suspect
    FROM dated_sessions
    GROUP BY client_id, day
),
client_setups AS (
    SELECT client_id, count(DISTINCT (os, normalized_channel, country)) AS setups FROM dated_sessions GROUP BY ALL
)
SELECT
    client_id,
    count(*) FILTER (suspect) AS suspect_days,
    count(*) AS active_days,
    sum(day_rows)::BIGINT AS row_count,
    max(day_rows) AS peak_rows,
    setups,
    row_count / (SELECT count(*) FROM dated_sessions) AS row_share
FROM days
JOIN client_setups USING (client_id)
GROUP BY client_id, setups
HAVING bool_or(suspect)

WITH channels AS (
    SELECT client_id, min(normalized_channel) AS channel FROM dated_sessions GROUP BY ALL HAVING channel IS NOT NULL
),
recently_active AS (
    SELECT DISTINCT client_id, day + unnest(range(1, 15))::INTEGER AS start FROM client_days
),
changes AS (
    SELECT
        client_id,
        start,
        channel,
        first_use IS NOT NULL AS takes_part,
        sum(CASE WHEN day >= start THEN searches ELSE -searches END) AS change
    FROM recently_active
    JOIN channels USING (client_id)
    JOIN client_days USING (client_id)
    LEFT JOIN participants USING (client_id)
    WHERE day BETWEEN start - 14 AND start + 13
        AND (start = first_use OR client_id NOT IN (
            SELECT client_id FROM uploads WHERE kind IN ('addon', 'experiment') AND client_id IS NOT NULL
        ))
    GROUP BY ALL
)
SELECT
    strftime(start, '%Y%m%d') AS min_date,
    channel,
    count(*) FILTER (takes_part) AS participants,
    count(*) FILTER (NOT takes_part) AS controls,
    avg(change) FILTER (takes_part) AS participant_change,
    avg(change) FILTER (NOT takes_part) AS control_change,
    participant_change - control_change AS effect
FROM changes
GROUP BY start, channel
HAVING count(DISTINCT takes_part) = 2

WITH activity AS (SELECT DISTINCT client_id, normalized_channel AS channel, day FROM dated_sessions)
SELECT
    strftime(line.day, '%Y%m%d') AS date,
    line.channel,
    count(DISTINCT client_id) FILTER (activity.day = line.day) AS daily_clients,
    count(DISTINCT client_id) FILTER (activity.day > line.day - 7) AS weekly_clients,
    count(DISTINCT client_id) AS monthly_clients
FROM (SELECT DISTINCT channel, day FROM activity) AS line
JOIN activity ON activity.channel IS NOT DISTINCT FROM line.channel AND activity.day BETWEEN line.day - 27 AND line.day
GROUP BY ALL

SELECT client_id, submission_date AS date, entry.engine, entry.source, sum(entry.count)::BIGINT AS searches
FROM (SELECT client_id, submission_date, unnest(entries) AS entry FROM dated_sessions)
GROUP BY ALL
HAVING sum(entry.count) > 0

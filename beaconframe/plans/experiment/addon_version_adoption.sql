WITH daily AS (
    SELECT client_id, submission_date, first(partner_version ORDER BY stored_at DESC, partner_version DESC) AS version
    FROM uploads
    WHERE kind IN ('addon', 'experiment') AND client_id IS NOT NULL AND partner_version IS NOT NULL
    GROUP BY ALL
),
firsts AS (SELECT client_id, version, min(submission_date) AS first_day FROM daily GROUP BY ALL)
SELECT
    submission_date,
    version AS partner_version,
    count(*) AS client_count,
    count(*) FILTER (submission_date = first_day) AS first_time_clients,
    count(*) / sum(count(*)) OVER (PARTITION BY submission_date) AS share
FROM daily
JOIN firsts USING (client_id, version)
GROUP BY submission_date, version

WITH pairs AS (
    SELECT client_id, submission_date FROM addon_pings JOIN experiment_pings USING (client_id, submission_date)
),
kept AS (
    SELECT client_id, submission_date
    FROM participants
    JOIN sessions USING (client_id)
    WHERE submission_date_s3 > '20170101' AND day >= first_use - 14
)
SELECT
    (SELECT count(*) FROM pairs WHERE submission_date = '20170211') AS pairs_on_day,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM pairs)) AS experiment_days,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM kept)) AS summary_days,
    (SELECT count(DISTINCT client_id) FROM kept) AS summary_clients,
    (SELECT count(*) FROM (FROM pairs UNION FROM kept)) AS profile_rows,
    (SELECT count(*) FROM (FROM pairs INTERSECT FROM kept)) AS matched_days

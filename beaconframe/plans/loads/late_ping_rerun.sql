SELECT
    submission_date AS submission,
    count(*) FILTER (strftime(stored_at, '%Y%m%d') <= submission_date) AS rows_first,
    count(*) AS rows_final,
    rows_final > rows_first AS rerun
FROM experiment_pings
GROUP BY submission_date

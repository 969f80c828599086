WITH cohorts AS (
    SELECT
        *,
        strftime(date_trunc('week', first_use), '%Y%m%d') AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM participants
)
SELECT
    cohort_week,
    ((day - first_use) // 7)::INTEGER AS week_number,
    cohort_size,
    count(DISTINCT client_id) AS retained,
    retained / cohort_size AS retention
FROM cohorts
JOIN experiment_pings USING (client_id)
WHERE day >= first_use
GROUP BY cohort_week, week_number, cohort_size

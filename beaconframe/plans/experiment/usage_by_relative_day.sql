SELECT
    (day - first_use)::INTEGER AS relative_day,
    count(*) AS active_clients,
    median(seconds) / 3600 AS median_hours,
    median(searches) AS median_searches,
    avg(searches) AS mean_searches,
    count(*) FILTER (default_true > 0) / count(*) AS default_share
FROM participants
JOIN client_days USING (client_id)
WHERE day >= first_use - 14
GROUP BY ALL

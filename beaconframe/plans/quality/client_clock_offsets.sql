SELECT
    client_id,
    count(*) AS ping_count,
    min(minutes) AS least_lag_minutes,
    list_sort(list(minutes))[(count(*) + 1) // 2] AS median_lag_minutes,
    CASE
        WHEN median_lag_minutes < -30 THEN 'ahead'
        WHEN least_lag_minutes > 30 AND ping_count >= 3 THEN 'behind'
        ELSE 'plausible'
    END AS clock
FROM (SELECT client_id, floor((epoch_us(stored_at) - epoch_us(created)) / 60e6)::BIGINT AS minutes FROM uploads)
WHERE client_id IS NOT NULL AND minutes IS NOT NULL
GROUP BY client_id

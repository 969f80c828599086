SELECT
    date_trunc('hour', created) AS window_start,
    event,
    count(*) AS ping_count,
    max(epoch_us(stored_at) - epoch_us(created)) // 1000 AS max_delay_ms
FROM experiment_pings
WHERE created BETWEEN stored_at - INTERVAL 24 HOUR AND stored_at
GROUP BY ALL

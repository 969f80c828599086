SELECT a.client_id, enabled_at, count(DISTINCT document_id) AS confirmations, min(stored_at) AS first_confirmed_at
FROM (SELECT DISTINCT client_id, stored_at AS enabled_at FROM addon_pings WHERE event = 'enabled') AS a
LEFT JOIN experiment_pings e
    ON e.client_id = a.client_id
    AND event IN ('partnerInstalled', 'partnerEnabled')
    AND stored_at BETWEEN enabled_at - INTERVAL 1 HOUR AND enabled_at + INTERVAL 1 HOUR
WHERE a.client_id IS NOT NULL
GROUP BY ALL

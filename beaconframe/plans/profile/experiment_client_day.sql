WITH addon_days AS (SELECT client_id, submission_date, count(*) AS sent FROM addon_pings GROUP BY ALL)
SELECT
    client_id,
    submission_date AS date,
    count(*) FILTER (event = 'enabled') AS partner_enabled,
    count(*) FILTER (event = 'disabled') AS partner_disabled,
    count(*) FILTER (event = 'partnerEnabled') AS test_enabled,
    count(*) FILTER (event = 'partnerDisabled') AS test_disabled,
    count(*) FILTER (event = 'partnerInstalled') AS test_installed,
    count(*) FILTER (event = 'partnerUninstalled') AS test_uninstalled,
    count(*) - partner_enabled - partner_disabled - test_enabled - test_disabled
        - test_installed - test_uninstalled AS other_events,
    coalesce(max(sent), 0) AS addon_pings
FROM experiment_pings
LEFT JOIN addon_days USING (client_id, submission_date)
WHERE client_id IS NOT NULL
GROUP BY client_id, submission_date

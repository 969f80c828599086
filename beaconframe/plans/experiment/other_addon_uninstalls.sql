WITH clients AS (
    SELECT list_distinct(flatten(list(addon_ids))) AS installed, bool_or(event = 'partnerUninstalled') AS uninstaller
    FROM experiment_pings
    WHERE client_id IS NOT NULL
    GROUP BY client_id
)
SELECT
    addon_id,
    count(*) AS client_count,
    count(*) FILTER (uninstaller) AS uninstallers,
    uninstallers / client_count / (SELECT nullif(avg(uninstaller::INTEGER), 0) FROM clients) AS lift
FROM (SELECT unnest(installed) AS addon_id, uninstaller FROM clients)
WHERE addon_id <> 'testpilot@partner.example'
GROUP BY addon_id

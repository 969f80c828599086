WITH endings AS (
    SELECT
        min(day) IS NOT NULL AS uninstalled,
        coalesce(min(day), greatest(first_use, (SELECT max(day) FROM uploads))) - first_use AS duration
    FROM participants p
    LEFT JOIN experiment_pings e ON e.client_id = p.client_id AND event = 'partnerUninstalled' AND day >= first_use
    GROUP BY p.client_id, first_use
),
durations AS (
    SELECT
        duration::INTEGER AS duration_days,
        (sum(count(*)) OVER (ORDER BY duration DESC))::BIGINT AS at_risk,
        count(*) FILTER (uninstalled) AS uninstalls,
        count(*) FILTER (NOT uninstalled) AS censored
    FROM endings
    GROUP BY duration
)
SELECT *, product(1 - uninstalls / at_risk) OVER (ORDER BY duration_days) AS survival FROM durations

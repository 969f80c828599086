WITH pairs AS (
    SELECT
        client_id,
        submission_date AS date,
        count(*) FILTER (e.event = 'partnerInstalled') AS test_installed,
        count(*) FILTER (e.event = 'partnerUninstalled') AS test_uninstalled,
        bool_or(greatest(a.stored_at, e.stored_at) < TIMESTAMP '2017-02-12') AS paired_early
    FROM addon_pings a
    JOIN experiment_pings e USING (client_id, submission_date)
    GROUP BY ALL
),
early_participants AS (
    SELECT client_id, try_strptime(min(stated_day), '%Y%m%d')::DATE AS early_first_use
    FROM experiment_pings
    WHERE stored_at < TIMESTAMP '2017-02-12'
        AND client_id IN (SELECT client_id FROM addon_pings WHERE stored_at < TIMESTAMP '2017-02-12')
    GROUP BY client_id
    HAVING regexp_full_match(min(stated_day), '[0-9]{8}')
),
usage AS (
    SELECT
        client_id,
        submission_date AS date,
        sum(seconds)::BIGINT / 3600 AS session_hours,
        count(*) FILTER (is_default_browser) AS trues,
        count(*) FILTER (NOT is_default_browser) AS falses,
        count(*) FILTER (is_default_browser IS NULL) AS unknowns,
        flatten(list(entries)) AS day_entries,
        bool_or(stored_at < TIMESTAMP '2017-02-12' AND day >= early_first_use - 14) AS used_early
    FROM participants
    JOIN sessions USING (client_id)
    LEFT JOIN early_participants USING (client_id)
    WHERE submission_date_s3 > '20170101' AND day >= first_use - 14
    GROUP BY ALL
),
search_totals AS (
    SELECT client_id, date, sum(greatest(engine_total, 0))::BIGINT AS searches
    FROM (
        SELECT client_id, date, sum(entry.count) AS engine_total
        FROM (SELECT client_id, date, unnest(day_entries) AS entry FROM usage)
        GROUP BY client_id, date, entry.engine, entry.source
    )
    GROUP BY ALL
)
SELECT
    client_id,
    date,
    session_hours,
    CASE greatest(trues, falses, unknowns) WHEN trues THEN TRUE WHEN falses THEN FALSE END AS is_default_browser,
    coalesce(searches, 0) AS searches,
    test_installed,
    test_uninstalled,
    NOT (paired_early IS TRUE OR used_early IS TRUE) AS is_new
FROM usage
LEFT JOIN search_totals USING (client_id, date)
FULL JOIN pairs USING (client_id, date)

WITH last_settings AS (
    SELECT client_id, ping ->> '$.environment.settings.telemetryEnabled' AS setting
    FROM uploads
    WHERE client_id IS NOT NULL AND json_type(ping, '$.environment.settings.telemetryEnabled') = 'BOOLEAN'
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY stored_at DESC, setting) = 1
),
opted_out AS (SELECT client_id FROM last_settings WHERE setting = 'false'),
stored_rows AS (
    SELECT 'partner_testpilot' AS table_name, submission_date, client_id IN (FROM opted_out) AS erased
    FROM addon_pings
    UNION ALL
    SELECT 'partner_testpilottest', submission_date, client_id IN (FROM opted_out)
    FROM experiment_pings
    UNION ALL
    SELECT
        'containers_testpilottest',
        submission_date,
        uuid IN (SELECT uuid FROM container_pings JOIN opted_out USING (client_id))
    FROM container_pings
)
SELECT
    table_name,
    submission_date AS submission,
    count(*) AS rows_before,
    count(*) FILTER (erased IS NOT TRUE) AS rows_after
FROM stored_rows
GROUP BY ALL

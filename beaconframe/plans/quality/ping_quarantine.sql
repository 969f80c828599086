WITH checked AS (
    SELECT
        document_id,
        doc_type,
        submission_date,
        CASE WHEN NOT readable THEN ['unreadable'] ELSE list_filter([
            CASE WHEN created IS NULL THEN 'bad_created' END,
            CASE WHEN stated_day IS DISTINCT FROM submission_date THEN 'day_mismatch' END,
            CASE WHEN client_id IS NULL THEN 'no_client' END,
            CASE WHEN test IS NULL THEN 'no_test' END,
            CASE WHEN json_type(ping, '$.environment.settings.telemetryEnabled') NOT IN ('NULL', 'BOOLEAN')
                OR json_type(ping, '$.environment.addons.activeAddons') NOT IN ('NULL', 'OBJECT')
                OR json_type(ping, '$.payload.events') NOT IN ('NULL', 'ARRAY')
                OR list_bool_or([
                    json_type(payload, name) <> 'NULL' AND NOT (
                        json_type(payload, name) IN ('BIGINT', 'UBIGINT')
                        AND try_cast(payload ->> name AS BIGINT) IS NOT NULL
                    )
                    FOR name IN [
                        'userContextId', 'clickedContainerTabCount', 'hiddenContainersCount',
                        'shownContainersCount', 'totalContainersCount', 'totalContainerTabsCount',
                        'totalNonContainerTabsCount'
                    ]
                ]) THEN 'wrong_type' END
        ], lambda reason: reason IS NOT NULL) END AS reasons
    FROM uploads
    WHERE doc_type IN ('testpilot', 'testpilottest')
)
SELECT * FROM checked WHERE len(reasons) > 0

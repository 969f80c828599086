SELECT
    client_id,
    creation_date,
    ping ->> '$.meta.geoCountry' AS geo,
    ping ->> '$.environment.settings.locale' AS locale,
    channel,
    ping ->> '$.meta.os' AS os,
    CASE WHEN json_type(ping, '$.environment.settings.telemetryEnabled') = 'BOOLEAN'
        THEN (ping ->> '$.environment.settings.telemetryEnabled') = 'true' END AS telemetry_enabled,
    list_contains(addon_ids, 'testpilot@partner.example') AS has_addon,
    partner_version,
    event,
    ping ->> '$.payload.events[0].object' AS event_object,
    test,
    submission_date AS submission
FROM addon_pings

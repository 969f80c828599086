WITH
-- Every upload, with its body as JSON if that is an object.
upload_bodies AS (
    SELECT
        * REPLACE (make_timestamp(epoch_us(stored_at)) AS stored_at),
        CASE WHEN regexp_full_match(submission_date, '[0-9]{8}')
            THEN try_strptime(submission_date, '%Y%m%d')::DATE END AS day,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS ping
    FROM pings
),
upload_fields AS (
    SELECT
        *,
        ping IS NOT NULL AS readable,
        ping ->> '$.clientId' AS client_id,
        ping ->> '$.creationDate' AS creation_date,
        CASE WHEN regexp_full_match(creation_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z')
            THEN try_strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%gZ') END AS created,
        ping ->> '$.meta.submissionDate' AS stated_day,
        ping ->> '$.meta.normalizedChannel' AS channel,
        ping ->> '$.payload.test' AS test,
        ping -> '$.payload.payload' AS payload,
        CASE WHEN json_type(ping, '$.environment.addons.activeAddons') = 'OBJECT'
            THEN json_keys(ping, '$.environment.addons.activeAddons') END AS addon_ids,
        ping ->> '$.environment.addons.activeAddons."testpilot@partner.example".version' AS partner_version,
        CASE WHEN doc_type = 'testpilot' THEN ping ->> '$.payload.events[0].event'
            ELSE ping ->> '$.payload.payload.event' END AS event
    FROM upload_bodies
),
uploads AS (
    SELECT
        *,
        CASE
            WHEN app_name <> 'Browser' THEN NULL
            WHEN doc_type = 'testpilot' AND test = '@testpilot-addon'
                AND (ping ->> '$.payload.events[0].object') = 'testpilot@partner.example' THEN 'addon'
            WHEN doc_type = 'testpilottest' AND test = 'testpilot@partner.example'
                AND event IS NOT NULL THEN 'experiment'
            WHEN doc_type = 'testpilottest' AND test = '@testpilot-containers' THEN 'container'
        END AS kind
    FROM upload_fields
),
addon_pings AS (SELECT * FROM uploads WHERE kind = 'addon'),
experiment_pings AS (SELECT * FROM uploads WHERE kind = 'experiment'),
-- "integers" maps each field of the inner payload to its value, if that is a 64-bit integer.
container_pings AS (
    SELECT
        *,
        payload ->> '$.uuid' AS uuid,
        map_from_entries([
            (name, CASE WHEN json_type(payload -> name) IN ('BIGINT', 'UBIGINT')
                THEN try_cast(payload ->> name AS BIGINT) END)
            FOR name IN json_keys(payload)
        ]) AS integers
    FROM uploads
    WHERE kind = 'container'
),
enrolled_clients AS (
    SELECT client_id, min(stated_day) AS min_date
    FROM experiment_pings
    WHERE client_id IN (SELECT client_id FROM addon_pings)
    GROUP BY client_id
),
participants AS (
    SELECT *, try_strptime(min_date, '%Y%m%d')::DATE AS first_use
    FROM enrolled_clients
    WHERE regexp_full_match(min_date, '[0-9]{8}') AND first_use IS NOT NULL
),
-- Every summary row. Its "entries" are the search counts that no later one in the list replaces.
sessions AS (
    SELECT
        * REPLACE (make_timestamp(epoch_us(stored_at)) AS stored_at),
        CASE WHEN regexp_full_match(submission_date, '[0-9]{8}')
            THEN try_strptime(submission_date, '%Y%m%d')::DATE END AS day,
        coalesce(subsession_length, 0) AS seconds,
        coalesce(list_sum([entry.count FOR entry IN entries]), 0)::BIGINT AS searches
    FROM (
        SELECT *, list_filter(search_counts, lambda entry, place: entry IS NOT NULL AND len(list_filter(
            search_counts[place + 1:],
            lambda later: later IS NOT NULL
                AND later.engine IS NOT DISTINCT FROM entry.engine
                AND later.source IS NOT DISTINCT FROM entry.source
        )) = 0) AS entries
        FROM main_summary
    )
),
dated_sessions AS (SELECT * FROM sessions WHERE client_id IS NOT NULL AND day IS NOT NULL),
client_days AS (
    SELECT
        client_id,
        submission_date AS date,
        day,
        count(*) AS subsessions,
        sum(seconds)::BIGINT AS seconds,
        sum(searches)::BIGINT AS searches,
        count(*) FILTER (is_default_browser) AS default_true,
        count(*) FILTER (NOT is_default_browser) AS default_false,
        count(*) FILTER (is_default_browser IS NULL) AS default_unknown,
        CASE greatest(default_true, default_false, default_unknown)
            WHEN default_true THEN TRUE WHEN default_false THEN FALSE END AS usual_default
    FROM dated_sessions
    GROUP BY client_id, submission_date, day
),
-- The export with empty cells as null. Each "n_" column is the integer value of the cell it names.
box_rows AS (
    SELECT
        *,
        split_part(udid, '|', 1) AS partner_id,
        CASE WHEN regexp_full_match(start_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN strftime(try_strptime(start_time, '%Y-%m-%d %H:%M:%S'), '%Y%m%d') END AS search_day,
        try_cast(regexp_extract(
            COLUMNS('.*(?:_count|_length|_index|selection_time|show_time)$'), '^[\s\v]*([+-]?\d+)[\s\v]*$', 1
        ) AS BIGINT) AS "n_\0"
    FROM (SELECT nullif(COLUMNS('.*'), '') AS "\0" FROM search_export)
)

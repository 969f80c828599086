SELECT
    CASE kind
        WHEN 'addon' THEN 'partner_testpilot'
        WHEN 'experiment' THEN 'partner_testpilottest'
        ELSE 'containers_testpilottest'
    END AS table_name,
    submission_date AS submission,
    CASE WHEN kind = 'addon' THEN ping ->> '$.payload.events[0].event' ELSE payload ->> '$.event' END AS event,
    coalesce(
        regexp_full_match(submission_date, '[0-9]{8}')
        AND DATE '2017-03-06' - try_strptime(submission_date, '%Y%m%d')::DATE > 30,
        false
    ) AS expired,
    count(*) AS ping_count,
    count(DISTINCT CASE WHEN kind = 'container' THEN payload ->> '$.uuid' ELSE client_id END) AS senders
FROM uploads
WHERE kind IS NOT NULL
GROUP BY ALL

SELECT
    CASE kind
        WHEN 'addon' THEN 'partner_testpilot'
        WHEN 'experiment' THEN 'partner_testpilottest'
        ELSE 'containers_testpilottest'
    END AS table_name,
    submission_date AS submission,
    count(*) AS row_count,
    count(DISTINCT CASE WHEN kind = 'container' THEN payload ->> '$.uuid' ELSE client_id END) AS senders
FROM uploads
WHERE kind IS NOT NULL
GROUP BY ALL

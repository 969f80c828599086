SELECT
    CASE kind
        WHEN 'addon' THEN 'partner_testpilot'
        WHEN 'experiment' THEN 'partner_testpilottest'
        ELSE 'containers_testpilottest'
    END AS table_name,
    submission_date AS submission,
    count(*) FILTER (strftime(stored_at, '%Y%m%d') <= submission_date) AS stored_rows,
    count(*) AS expected_rows,
    CASE WHEN stored_rows = expected_rows THEN 'equal' ELSE 'short' END AS status
FROM uploads
WHERE kind IS NOT NULL
GROUP BY 1, 2

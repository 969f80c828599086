WITH outcomes AS (
    SELECT
        submission_date,
        CASE
            WHEN app_name <> 'Browser' THEN 'other_app'
            WHEN doc_type NOT IN ('testpilot', 'testpilottest') THEN 'other_doc_type'
            WHEN NOT readable THEN 'unreadable'
            WHEN kind IS NOT NULL THEN kind
            WHEN doc_type = 'testpilot' AND test = '@testpilot-addon' THEN 'other_object'
            WHEN doc_type = 'testpilottest' AND test = 'testpilot@partner.example' THEN 'null_event'
            ELSE 'other_test'
        END AS outcome,
        count(*) AS ping_count
    FROM uploads
    GROUP BY ALL
)
SELECT *, ping_count / sum(ping_count) OVER (PARTITION BY submission_date) AS share FROM outcomes

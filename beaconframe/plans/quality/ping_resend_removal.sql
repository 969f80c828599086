SELECT
    document_id, doc_type, submission_date, app_name, stored_at, strlen(body) AS body_bytes,
    count(*) OVER copies_of AS copies,
    count(DISTINCT submission_date) OVER copies_of AS days_seen
FROM uploads
WINDOW copies_of AS (PARTITION BY document_id)
QUALIFY row_number() OVER (copies_of ORDER BY stored_at, submission_date, doc_type, app_name, body NULLS LAST) = 1

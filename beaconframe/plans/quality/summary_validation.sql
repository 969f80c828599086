SELECT
    submission_date_s3,
    count(*) AS row_count,
    count(*) - count(DISTINCT document_id) AS extra_copies,
    count(*) FILTER (client_id IS NULL) AS no_client,
    count(*) FILTER (day IS NULL) AS bad_day,
    count(*) FILTER (day IS NOT NULL AND submission_date < submission_date_s3) AS filed_late,
    count(*) FILTER (subsession_length IS NULL OR subsession_length NOT BETWEEN 0 AND 86400) AS bad_length,
    count(*) FILTER (len(entries) < list_count(search_counts)) AS repeated_key,
    count(*) FILTER (list_bool_or([coalesce(entry.count, -1) < 0 FOR entry IN search_counts])) AS bad_count
FROM sessions
GROUP BY submission_date_s3

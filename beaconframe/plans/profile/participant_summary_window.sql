SELECT
    client_id, min_date, submission_date, normalized_channel, os, is_default_browser,
    subsession_length, default_search_engine, search_counts
FROM participants
JOIN sessions USING (client_id)
WHERE submission_date_s3 > '20170101' AND day >= first_use - 14

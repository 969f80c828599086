SELECT
    client_id,
    strftime(min(day) OVER client, '%Y%m%d') AS first_day,
    strftime(max(day) OVER client, '%Y%m%d') AS last_day,
    count(*) OVER client AS subsessions,
    (sum(seconds) OVER client)::BIGINT / 3600 AS session_hours,
    stored_at AS last_stored_at,
    normalized_channel AS channel,
    os,
    default_search_engine AS search_default
FROM sessions
WHERE client_id IS NOT NULL
WINDOW client AS (PARTITION BY client_id)
QUALIFY row_number() OVER (
    client ORDER BY stored_at DESC, channel NULLS LAST, os NULLS LAST, search_default NULLS LAST
) = 1

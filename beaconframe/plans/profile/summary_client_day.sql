WITH settings AS (
    SELECT client_id, day, normalized_channel AS channel, os, default_search_engine AS search_default
    FROM dated_sessions
    QUALIFY row_number() OVER (
        PARTITION BY client_id, day
        ORDER BY channel DESC NULLS LAST, os DESC NULLS LAST, search_default DESC NULLS LAST
    ) = 1
)
SELECT
    client_id, date, subsessions, seconds / 3600 AS session_hours, searches, default_true, default_false,
    default_unknown, usual_default AS is_default_browser, channel, os, search_default
FROM client_days
JOIN settings USING (client_id, day)

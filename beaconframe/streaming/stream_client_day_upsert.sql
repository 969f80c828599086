SELECT client_id, date, subsessions, seconds / 3600 AS session_hours, searches, usual_default AS is_default_browser
FROM client_days

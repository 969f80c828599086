WITH active AS (SELECT DISTINCT client_id, date_trunc('week', day)::DATE AS monday FROM dated_sessions),
moves AS (
    SELECT
        coalesce(this.client_id, earlier.client_id) AS client,
        coalesce(this.monday, earlier.monday + 7) AS week_start,
        CASE
            WHEN this.client_id IS NULL THEN 'lapsed'
            WHEN earlier.client_id IS NOT NULL THEN 'retained'
            WHEN this.monday = min(this.monday) OVER (PARTITION BY this.client_id) THEN 'new'
            ELSE 'returned'
        END AS move
    FROM active this
    FULL JOIN active earlier ON earlier.client_id = this.client_id AND earlier.monday + 7 = this.monday
)
SELECT
    strftime(week_start, '%Y%m%d') AS week,
    client IN (SELECT client_id FROM enrolled_clients) AS enrolled,
    count(*) FILTER (move <> 'lapsed') AS active_clients,
    count(*) FILTER (move = 'new') AS new_clients,
    count(*) FILTER (move = 'retained') AS retained_clients,
    count(*) FILTER (move = 'returned') AS returned_clients,
    count(*) FILTER (move = 'lapsed') AS lapsed_clients
FROM moves
WHERE week_start <= (SELECT max(monday) FROM active)
GROUP BY 1, 2

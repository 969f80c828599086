WITH states AS (
    SELECT client_id, created, min(event) AS state
    FROM addon_pings
    WHERE event IN ('enabled', 'disabled') AND client_id IS NOT NULL AND created IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY client_id ORDER BY created)
            - row_number() OVER (PARTITION BY client_id, state ORDER BY created) AS run
    FROM states
)
SELECT
    client_id,
    state,
    min(created) AS started_at,
    lead(min(created)) OVER (PARTITION BY client_id ORDER BY min(created)) AS ended_at,
    count(*) AS reports
FROM runs
GROUP BY client_id, state, run

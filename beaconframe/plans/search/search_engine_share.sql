WITH totals AS (
    SELECT submission_date AS date, entry.source, entry.engine, sum(entry.count)::BIGINT AS searches
    FROM (SELECT submission_date, unnest(entries) AS entry FROM sessions WHERE day IS NOT NULL)
    GROUP BY ALL
    HAVING sum(entry.count) > 0
)
SELECT
    date,
    source,
    (row_number() OVER (PARTITION BY date, source ORDER BY searches DESC, engine NULLS LAST))::INTEGER AS place,
    engine,
    searches,
    searches / sum(searches) OVER (PARTITION BY date, source) AS share
FROM totals
QUALIFY place <= 5

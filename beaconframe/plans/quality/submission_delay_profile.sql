WITH classes AS (
    SELECT
        doc_type,
        channel,
        CASE
            WHEN day - created::DATE < 0 THEN 'future'
            WHEN day - created::DATE = 0 THEN 'same_day'
            WHEN day - created::DATE = 1 THEN 'next_day'
            WHEN day - created::DATE BETWEEN 2 AND 7 THEN 'within_week'
            WHEN day - created::DATE > 7 THEN 'older'
            ELSE 'unknown'
        END AS delay_class,
        count(*) AS ping_count,
        count(DISTINCT client_id) AS client_count
    FROM uploads
    WHERE readable
    GROUP BY ALL
)
SELECT *, ping_count / sum(ping_count) OVER (PARTITION BY doc_type, channel) AS share FROM classes

SELECT
    p.client_id,
    min_date,
    count(*) FILTER (day < first_use) AS days_before,
    count(*) FILTER (day >= first_use) AS days_after,
    coalesce(sum(seconds) FILTER (day < first_use), 0)::BIGINT / 3600 AS hours_before,
    coalesce(sum(seconds) FILTER (day >= first_use), 0)::BIGINT / 3600 AS hours_after,
    coalesce(sum(searches) FILTER (day < first_use), 0)::BIGINT AS searches_before,
    coalesce(sum(searches) FILTER (day >= first_use), 0)::BIGINT AS searches_after
FROM participants p
LEFT JOIN client_days d ON d.client_id = p.client_id AND day BETWEEN first_use - 14 AND first_use + 13
GROUP BY ALL

SELECT
    submission_date,
    count(*) AS row_count,
    count(integers['pinnedTabsCount']) FILTER (submission_date >= '20170220') AS pinned_rows,
    (sum(integers['pinnedTabsCount']) FILTER (submission_date >= '20170220'))::BIGINT AS pinned_total
FROM container_pings
GROUP BY submission_date

SELECT
    uuid,
    submission_date,
    count(*) AS ping_count,
    count(*) FILTER (event = 'open-tab') AS tabs_opened,
    count(DISTINCT integers['userContextId']) AS containers_used,
    max(integers['totalContainersCount']) AS max_containers,
    max(integers['totalContainerTabsCount']) AS max_container_tabs,
    max(integers['totalNonContainerTabsCount']) AS max_other_tabs,
    row_number() OVER (PARTITION BY uuid ORDER BY submission_date) = 1 AS is_first_day
FROM container_pings
WHERE uuid IS NOT NULL
GROUP BY uuid, submission_date

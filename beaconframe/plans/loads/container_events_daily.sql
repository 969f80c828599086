SELECT
    uuid,
    integers['userContextId'] AS userContextId,
    integers['clickedContainerTabCount'] AS clickedContainerTabCount,
    payload ->> '$.eventSource' AS eventSource,
    event,
    integers['hiddenContainersCount'] AS hiddenContainersCount,
    integers['shownContainersCount'] AS shownContainersCount,
    integers['totalContainersCount'] AS totalContainersCount,
    integers['totalContainerTabsCount'] AS totalContainerTabsCount,
    integers['totalNonContainerTabsCount'] AS totalNonContainerTabsCount,
    test,
    submission_date
FROM container_pings

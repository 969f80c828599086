WITH members AS (
    SELECT client_id, test, list(DISTINCT submission_date) AS days, count(*) OVER (PARTITION BY test) AS clients
    FROM uploads
    WHERE app_name = 'Browser' AND doc_type = 'testpilottest' AND client_id IS NOT NULL AND test IS NOT NULL
    GROUP BY client_id, test
)
SELECT
    a.test AS test_a,
    b.test AS test_b,
    a.clients AS clients_a,
    b.clients AS clients_b,
    count(*) AS shared_clients,
    count(*) FILTER (list_has_any(a.days, b.days)) AS same_day_clients,
    shared_clients / (clients_a + clients_b - shared_clients) AS jaccard
FROM members a
JOIN members b ON a.client_id = b.client_id AND a.test < b.test
GROUP BY test_a, test_b, clients_a, clients_b

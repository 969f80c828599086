SELECT client_id, min_date FROM enrolled_clients

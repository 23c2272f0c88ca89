SELECT s.circuit_id, s.customer_id,
       CASE WHEN c.customer_id IS NULL THEN 'no_client' ELSE 'inactive' END AS reason
FROM corp_client_service s LEFT JOIN corp_client c ON c.customer_id = s.customer_id
WHERE c.customer_id IS NULL OR c.status IS DISTINCT FROM 1

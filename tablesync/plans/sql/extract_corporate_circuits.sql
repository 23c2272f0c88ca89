SELECT s.customer_id AS company_id, s.circuit_id, s.company_branch AS location_name, s.setup_address AS address
FROM corp_client_service s
WHERE EXISTS (SELECT 1 FROM corp_client c WHERE c.customer_id = s.customer_id AND c.status = 1)

SELECT 'client' AS source, customer_id AS id, substring(trim(company_name, ' '), 1, 500) AS cut_value
FROM corp_client
UNION ALL
SELECT 'circuit' AS source, circuit_id AS id, substring(setup_address, 1, 500) AS cut_value
FROM corp_client_service

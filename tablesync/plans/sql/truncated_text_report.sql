SELECT 'corp_client' AS table_name, customer_id AS id, 'company_name' AS column_name,
       CAST(length(trim(company_name, ' ')) AS INTEGER) AS length
FROM corp_client WHERE length(trim(company_name, ' ')) > 500
UNION ALL
SELECT 'corp_client_service' AS table_name, circuit_id AS id, 'setup_address' AS column_name,
       CAST(length(setup_address) AS INTEGER) AS length
FROM corp_client_service WHERE length(setup_address) > 500

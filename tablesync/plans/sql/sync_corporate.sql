SELECT 'corporate_customers' AS feed, n AS extracted, 0::BIGINT AS updated, n AS inserted, 0::BIGINT AS kept, n AS target_rows, 'ok' AS status FROM (SELECT count(*) AS n FROM (SELECT customer_id AS company_id, company_name, contact_person, mobile AS contact_phone,
       email AS contact_email, status
FROM corp_client WHERE status = 1) x)
UNION ALL
SELECT 'corporate_circuits' AS feed, n AS extracted, 0::BIGINT AS updated, n AS inserted, 0::BIGINT AS kept, n AS target_rows, 'ok' AS status FROM (SELECT count(*) AS n FROM (SELECT s.customer_id AS company_id, s.circuit_id, s.company_branch AS location_name, s.setup_address AS address
FROM corp_client_service s
WHERE EXISTS (SELECT 1 FROM corp_client c WHERE c.customer_id = s.customer_id AND c.status = 1)) x)

SELECT 'customer_links' AS feed, stage, (SELECT count(*) FROM (SELECT l.location_name, l.link_id, c.customer_id, c.customer_name,
       l.link_name || ' (' || l.link_id || ')' AS link_name,
       CASE WHEN l.service_id IN (16, 3) THEN c.customer_address ELSE s.address END AS customer_address,
       s.contact_person_name || ' ' || s.contact_no AS contact
FROM customer_link l
LEFT JOIN crm_customer c ON c.cust_record_id = l.cust_record_id
LEFT JOIN link_service s ON s.link_record_id = l.link_record_id
 AND s.location_type = CASE WHEN l.service_id = 2 THEN 2 ELSE 1 END) x) AS row_count, 'ok' AS status FROM (VALUES ('extract'), ('staging')) v(stage)
UNION ALL
SELECT 'employees' AS feed, stage, (SELECT count(*) FROM (SELECT e.employee_id, e.full_name, e.mobile_no, e.official_email, o.location_name, d.designation_name
FROM employment e
LEFT JOIN office_location o ON o.location_id = e.location_id
LEFT JOIN designation d ON d.designation_id = e.func_designation_id
WHERE e.employee_id <> 111) x) AS row_count, 'ok' AS status FROM (VALUES ('extract'), ('staging')) v(stage)
UNION ALL
SELECT 'billing_customers' AS feed, stage, (SELECT count(*) FROM (SELECT customer_id, customer_name, address, mobile, email, is_without_onu FROM billing_customer) x) AS row_count, 'ok' AS status FROM (VALUES ('extract'), ('staging')) v(stage)
UNION ALL
SELECT 'survey' AS feed, stage, (SELECT count(*) FROM (SELECT l.link_name, e.item_code, e.link_record_id, l.link_id, l.otc, l.mrc, e.quantity, e.location_type, s.address
FROM equipment e
JOIN customer_link l ON l.link_record_id = e.link_record_id
LEFT JOIN link_service s ON s.link_record_id = e.link_record_id) x) AS row_count, 'ok' AS status FROM (VALUES ('extract'), ('staging')) v(stage)
UNION ALL
SELECT 'corporate_customers' AS feed, stage, (SELECT count(*) FROM (SELECT customer_id AS company_id, company_name, contact_person, mobile AS contact_phone,
       email AS contact_email, status
FROM corp_client WHERE status = 1) x) AS row_count, 'ok' AS status FROM (VALUES ('extract'), ('staging')) v(stage)
UNION ALL
SELECT 'corporate_circuits' AS feed, stage, (SELECT count(*) FROM (SELECT s.customer_id AS company_id, s.circuit_id, s.company_branch AS location_name, s.setup_address AS address
FROM corp_client_service s
WHERE EXISTS (SELECT 1 FROM corp_client c WHERE c.customer_id = s.customer_id AND c.status = 1)) x) AS row_count, 'ok' AS status FROM (VALUES ('extract'), ('staging')) v(stage)

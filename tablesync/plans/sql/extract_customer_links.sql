SELECT l.location_name, l.link_id, c.customer_id, c.customer_name,
       l.link_name || ' (' || l.link_id || ')' AS link_name,
       CASE WHEN l.service_id IN (16, 3) THEN c.customer_address ELSE s.address END AS customer_address,
       s.contact_person_name || ' ' || s.contact_no AS contact
FROM customer_link l
LEFT JOIN crm_customer c ON c.cust_record_id = l.cust_record_id
LEFT JOIN link_service s ON s.link_record_id = l.link_record_id
 AND s.location_type = CASE WHEN l.service_id = 2 THEN 2 ELSE 1 END

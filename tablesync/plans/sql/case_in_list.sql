SELECT link_record_id, CASE WHEN service_id IN (16, 3) THEN 'customer' ELSE 'site' END AS address_source
FROM customer_link

SELECT l.link_record_id, l.service_id, s.location_type, s.address
FROM customer_link l
LEFT JOIN link_service s ON s.link_record_id = l.link_record_id
 AND s.location_type = CASE WHEN l.service_id = 2 THEN 2 ELSE 1 END

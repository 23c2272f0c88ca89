SELECT l.link_record_id, s.location_type, s.address
FROM customer_link l LEFT JOIN link_service s ON s.link_record_id = l.link_record_id

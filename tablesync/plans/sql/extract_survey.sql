SELECT l.link_name, e.item_code, e.link_record_id, l.link_id, l.otc, l.mrc, e.quantity, e.location_type, s.address
FROM equipment e
JOIN customer_link l ON l.link_record_id = e.link_record_id
LEFT JOIN link_service s ON s.link_record_id = e.link_record_id

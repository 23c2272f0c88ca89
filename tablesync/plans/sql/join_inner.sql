SELECT e.link_record_id, e.item_code, e.quantity, l.link_id, l.service_id
FROM equipment e JOIN customer_link l ON l.link_record_id = e.link_record_id

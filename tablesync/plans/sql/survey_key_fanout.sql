WITH sv AS (
SELECT l.link_name, e.item_code, e.link_record_id, l.link_id, l.otc, l.mrc, e.quantity, e.location_type, s.address
FROM equipment e
JOIN customer_link l ON l.link_record_id = e.link_record_id
LEFT JOIN link_service s ON s.link_record_id = e.link_record_id
),
per_link AS (SELECT link_record_id, count(*) AS row_count FROM sv GROUP BY link_record_id HAVING count(*) >= 2)
SELECT p.link_record_id, p.row_count,
       (SELECT count(*) FROM equipment e WHERE e.link_record_id = p.link_record_id) AS equipment,
       (SELECT count(*) FROM link_service s WHERE s.link_record_id = p.link_record_id) AS sites
FROM per_link p

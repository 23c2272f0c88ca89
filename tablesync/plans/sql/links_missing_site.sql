SELECT l.link_record_id, l.service_id, CASE WHEN l.service_id = 2 THEN 2 ELSE 1 END AS wanted_type,
       (SELECT count(*) FROM link_service s WHERE s.link_record_id = l.link_record_id) AS sites
FROM customer_link l
WHERE NOT EXISTS (
  SELECT 1 FROM link_service s WHERE s.link_record_id = l.link_record_id
  AND s.location_type = CASE WHEN l.service_id = 2 THEN 2 ELSE 1 END
)

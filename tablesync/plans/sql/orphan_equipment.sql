SELECT e.link_record_id, count(*) AS row_count, CAST(coalesce(sum(e.quantity), 0) AS BIGINT) AS quantity
FROM equipment e
WHERE NOT EXISTS (SELECT 1 FROM customer_link l WHERE l.link_record_id = e.link_record_id)
GROUP BY e.link_record_id

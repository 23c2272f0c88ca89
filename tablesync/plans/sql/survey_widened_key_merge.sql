WITH s AS (
  SELECT l.link_name, e.item_code, e.link_record_id, l.link_id, l.otc, l.mrc, e.quantity, e.location_type, a.address
  FROM equipment e
  JOIN customer_link l ON l.link_record_id = e.link_record_id
  LEFT JOIN link_service a ON a.link_record_id = e.link_record_id)
SELECT * FROM s
UNION ALL
SELECT * FROM inv_survey t
WHERE NOT EXISTS (
  SELECT 1 FROM s WHERE s.link_record_id IS NOT DISTINCT FROM t.link_record_id
    AND rtrim(s.item_code, ' ') IS NOT DISTINCT FROM rtrim(t.item_code, ' ')
    AND s.location_type IS NOT DISTINCT FROM t.location_type)

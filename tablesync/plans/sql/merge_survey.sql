WITH s AS (
SELECT l.link_name, e.item_code, e.link_record_id, l.link_id, l.otc, l.mrc, e.quantity, e.location_type, s.address
FROM equipment e
JOIN customer_link l ON l.link_record_id = e.link_record_id
LEFT JOIN link_service s ON s.link_record_id = e.link_record_id
),
r1 AS (SELECT s.link_name AS link_name, s.item_code AS item_code, s.link_record_id AS link_record_id, s.link_id AS link_id, s.otc AS otc, s.mrc AS mrc, s.quantity AS quantity, s.location_type AS location_type, s.address AS address FROM s),
s_keys AS (SELECT s.link_record_id AS k, count(*) AS n FROM s WHERE s.link_record_id IS NOT NULL GROUP BY 1),
conflicts AS (
  SELECT count(*) AS n FROM r1 t JOIN s_keys ON s_keys.k = t.link_record_id WHERE s_keys.n > 1
),
s_single AS (SELECT s.* FROM s JOIN s_keys ON s_keys.k = s.link_record_id AND s_keys.n = 1),
updated AS (
  SELECT s.link_name AS link_name, s.item_code AS item_code, s.link_record_id AS link_record_id, s.link_id AS link_id, s.otc AS otc, s.mrc AS mrc, s.quantity AS quantity, s.location_type AS location_type, s.address AS address FROM r1 t JOIN s_single s ON s.link_record_id = t.link_record_id
),
kept AS (
  SELECT t.link_name, t.item_code, t.link_record_id, t.link_id, t.otc, t.mrc, t.quantity, t.location_type, t.address FROM r1 t
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.link_record_id = t.link_record_id)
),
inserted AS (
  SELECT s.link_name AS link_name, s.item_code AS item_code, s.link_record_id AS link_record_id, s.link_id AS link_id, s.otc AS otc, s.mrc AS mrc, s.quantity AS quantity, s.location_type AS location_type, s.address AS address FROM s
  WHERE NOT EXISTS (SELECT 1 FROM r1 t WHERE s.link_record_id = t.link_record_id)
)
SELECT * FROM (
  SELECT * FROM updated UNION ALL SELECT * FROM kept UNION ALL SELECT * FROM inserted
) r2 WHERE (SELECT n FROM conflicts) = 0
UNION ALL
SELECT * FROM r1 WHERE (SELECT n FROM conflicts) > 0

WITH s AS (
SELECT l.location_name, l.link_id, c.customer_id, c.customer_name,
       l.link_name || ' (' || l.link_id || ')' AS link_name,
       CASE WHEN l.service_id IN (16, 3) THEN c.customer_address ELSE s.address END AS customer_address,
       s.contact_person_name || ' ' || s.contact_no AS contact
FROM customer_link l
LEFT JOIN crm_customer c ON c.cust_record_id = l.cust_record_id
LEFT JOIN link_service s ON s.link_record_id = l.link_record_id
 AND s.location_type = CASE WHEN l.service_id = 2 THEN 2 ELSE 1 END
),
t AS (SELECT row_number() OVER () AS tid, * FROM inv_customer_link),
s_keys AS (
  SELECT rtrim(customer_id, ' ') AS c, rtrim(link_id, ' ') AS l, count(*) AS n FROM s
  WHERE customer_id IS NOT NULL AND link_id IS NOT NULL GROUP BY 1, 2
),
matches AS (
  SELECT t.tid, t.customer_id, t.link_id, s_keys.n FROM t
  JOIN s_keys ON s_keys.c = rtrim(t.customer_id, ' ') AND s_keys.l = rtrim(t.link_id, ' ')
),
conflicts AS (SELECT count(*) AS n FROM matches WHERE n > 1),
s_single AS (
  SELECT s.* FROM s JOIN s_keys ON s_keys.c = rtrim(s.customer_id, ' ') AND s_keys.l = rtrim(s.link_id, ' ')
  AND s_keys.n = 1
),
updated AS (SELECT s.location_name, s.link_id, s.customer_id, s.customer_name, s.link_name, s.customer_address, s.contact FROM t JOIN s_single s ON s.customer_id IS NOT NULL AND s.link_id IS NOT NULL AND t.customer_id IS NOT NULL AND t.link_id IS NOT NULL AND rtrim(s.customer_id, ' ') = rtrim(t.customer_id, ' ') AND rtrim(s.link_id, ' ') = rtrim(t.link_id, ' ')),
kept AS (SELECT t.location_name, t.link_id, t.customer_id, t.customer_name, t.link_name, t.customer_address, t.contact FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.customer_id IS NOT NULL AND s.link_id IS NOT NULL AND t.customer_id IS NOT NULL AND t.link_id IS NOT NULL AND rtrim(s.customer_id, ' ') = rtrim(t.customer_id, ' ') AND rtrim(s.link_id, ' ') = rtrim(t.link_id, ' '))),
inserted AS (SELECT s.location_name, s.link_id, s.customer_id, s.customer_name, s.link_name, s.customer_address, s.contact FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE s.customer_id IS NOT NULL AND s.link_id IS NOT NULL AND t.customer_id IS NOT NULL AND t.link_id IS NOT NULL AND rtrim(s.customer_id, ' ') = rtrim(t.customer_id, ' ') AND rtrim(s.link_id, ' ') = rtrim(t.link_id, ' '))),
merged AS (
  SELECT * FROM (SELECT * FROM updated UNION ALL SELECT * FROM kept UNION ALL SELECT * FROM inserted) r
  WHERE (SELECT n FROM conflicts) = 0
  UNION ALL
  SELECT location_name, link_id, customer_id, customer_name, link_name, customer_address, contact FROM inv_customer_link WHERE (SELECT n FROM conflicts) > 0
)
SELECT
  (SELECT count(*) FROM matches) AS updated,
  (SELECT count(*) FROM inserted) AS inserted,
  (SELECT count(*) FROM kept) AS kept,
  (SELECT n FROM conflicts) AS conflicts

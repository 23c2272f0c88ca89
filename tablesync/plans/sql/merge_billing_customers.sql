WITH s AS (
SELECT customer_id, customer_name, address, mobile, email, is_without_onu FROM billing_customer
),
r1 AS (SELECT s.customer_id AS customer_id, s.customer_name AS customer_name, s.address AS address, s.mobile AS mobile, s.email AS email, s.is_without_onu AS is_without_onu FROM s),
s_keys AS (SELECT rtrim(s.customer_id, ' ') AS k, count(*) AS n FROM s WHERE s.customer_id IS NOT NULL GROUP BY 1),
conflicts AS (
  SELECT count(*) AS n FROM r1 t JOIN s_keys ON s_keys.k = rtrim(t.customer_id, ' ') WHERE s_keys.n > 1
),
s_single AS (SELECT s.* FROM s JOIN s_keys ON s_keys.k = rtrim(s.customer_id, ' ') AND s_keys.n = 1),
updated AS (
  SELECT s.customer_id AS customer_id, s.customer_name AS customer_name, s.address AS address, s.mobile AS mobile, s.email AS email, s.is_without_onu AS is_without_onu FROM r1 t JOIN s_single s ON rtrim(s.customer_id, ' ') = rtrim(t.customer_id, ' ')
),
kept AS (
  SELECT t.customer_id, t.customer_name, t.address, t.mobile, t.email, t.is_without_onu FROM r1 t
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE rtrim(s.customer_id, ' ') = rtrim(t.customer_id, ' '))
),
inserted AS (
  SELECT s.customer_id AS customer_id, s.customer_name AS customer_name, s.address AS address, s.mobile AS mobile, s.email AS email, s.is_without_onu AS is_without_onu FROM s
  WHERE NOT EXISTS (SELECT 1 FROM r1 t WHERE rtrim(s.customer_id, ' ') = rtrim(t.customer_id, ' '))
)
SELECT * FROM (
  SELECT * FROM updated UNION ALL SELECT * FROM kept UNION ALL SELECT * FROM inserted
) r2 WHERE (SELECT n FROM conflicts) = 0
UNION ALL
SELECT * FROM r1 WHERE (SELECT n FROM conflicts) > 0

WITH latest AS (
  SELECT customer_id, cycle_ts, customer_name, address, mobile, email, is_without_onu FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY cycle_ts DESC) AS rn
    FROM billing_customer_feed
  ) WHERE rn = 1
),
s AS (SELECT customer_id, customer_name, address, mobile, email, is_without_onu FROM latest),
t AS (SELECT row_number() OVER () AS tid, * FROM billing_customer),
conflicts AS (
  SELECT count(*) AS n FROM (SELECT t.tid FROM t JOIN s ON s.customer_id IS NOT NULL AND t.customer_id IS NOT NULL AND rtrim(s.customer_id, ' ') = rtrim(t.customer_id, ' ') GROUP BY t.tid HAVING count(*) > 1)
),
updated AS (
  SELECT t.customer_id, s.customer_name, s.address, s.mobile, s.email, s.is_without_onu
  FROM t JOIN s ON s.customer_id IS NOT NULL AND t.customer_id IS NOT NULL AND rtrim(s.customer_id, ' ') = rtrim(t.customer_id, ' ')
),
kept AS (
  SELECT t.customer_id, t.customer_name, t.address, t.mobile, t.email, t.is_without_onu FROM t
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.customer_id IS NOT NULL AND t.customer_id IS NOT NULL AND rtrim(s.customer_id, ' ') = rtrim(t.customer_id, ' '))
),
inserted AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE s.customer_id IS NOT NULL AND t.customer_id IS NOT NULL AND rtrim(s.customer_id, ' ') = rtrim(t.customer_id, ' ')))
SELECT * FROM (SELECT * FROM updated UNION ALL SELECT * FROM kept UNION ALL SELECT * FROM inserted) r
WHERE (SELECT n FROM conflicts) = 0
UNION ALL
SELECT customer_id, customer_name, address, mobile, email, is_without_onu FROM billing_customer
WHERE (SELECT n FROM conflicts) > 0

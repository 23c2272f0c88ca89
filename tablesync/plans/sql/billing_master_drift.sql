WITH latest AS (
  SELECT customer_id, cycle_ts, customer_name, address, mobile, email, is_without_onu FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY cycle_ts DESC) AS rn
    FROM billing_customer_feed
  ) WHERE rn = 1
)
SELECT m.customer_id, l.cycle_ts,
  CAST((m.customer_name IS DISTINCT FROM l.customer_name)::INT + (m.address IS DISTINCT FROM l.address)::INT
     + (m.mobile IS DISTINCT FROM l.mobile)::INT + (m.email IS DISTINCT FROM l.email)::INT
     + (m.is_without_onu IS DISTINCT FROM l.is_without_onu)::INT AS INTEGER) AS differing
FROM billing_customer m JOIN latest l ON l.customer_id = m.customer_id
WHERE (m.customer_name IS DISTINCT FROM l.customer_name) OR (m.address IS DISTINCT FROM l.address)
   OR (m.mobile IS DISTINCT FROM l.mobile) OR (m.email IS DISTINCT FROM l.email)
   OR (m.is_without_onu IS DISTINCT FROM l.is_without_onu)

WITH latest AS (
  SELECT customer_id, cycle_ts, customer_name, address, mobile, email, is_without_onu FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY cycle_ts DESC) AS rn
    FROM billing_customer_feed
  ) WHERE rn = 1
)
SELECT * FROM latest

SELECT cycle_ts, customer_id, loaded_at, count(*) AS copies
FROM billing_customer_feed
GROUP BY cycle_ts, loaded_at, customer_id, customer_name, address, mobile, email, is_without_onu
HAVING count(*) >= 2

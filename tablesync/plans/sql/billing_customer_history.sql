WITH states AS (
  SELECT DISTINCT customer_id, cycle_ts, customer_name, address, mobile, email, is_without_onu
  FROM billing_customer_feed),
marked AS (
  SELECT *, row(customer_name, address, mobile, email, is_without_onu) AS vals,
         lag(row(customer_name, address, mobile, email, is_without_onu)) OVER w AS earlier,
         row_number() OVER w AS place
  FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY cycle_ts)),
periods AS (SELECT * FROM marked WHERE place = 1 OR vals IS DISTINCT FROM earlier)
SELECT customer_id, cycle_ts AS valid_from,
       lead(cycle_ts) OVER (PARTITION BY customer_id ORDER BY cycle_ts) AS valid_to,
       customer_name, address, mobile, email, is_without_onu
FROM periods

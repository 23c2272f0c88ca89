SELECT f.cycle_ts, f.loaded_at, f.customer_id,
       CAST(floor((epoch_us(f.loaded_at) - epoch_us(f.cycle_ts)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM billing_customer_feed f
WHERE EXISTS (
  SELECT 1 FROM billing_customer_feed g WHERE g.cycle_ts > f.cycle_ts AND g.loaded_at < f.loaded_at
)

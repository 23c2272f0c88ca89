WITH good AS (SELECT DISTINCT target_id, cycle_ts FROM sync_cycle_log WHERE outcome = 'ok'),
pairs AS (
  SELECT target_id, cycle_ts AS a, lead(cycle_ts) OVER (PARTITION BY target_id ORDER BY cycle_ts) AS b,
         (SELECT max(cycle_ts) FROM sync_cycle_log) AS log_end
  FROM good),
outages AS (
  SELECT * FROM pairs
  WHERE b >= a + INTERVAL 10 MINUTE OR (b IS NULL AND log_end >= a + INTERVAL 5 MINUTE))
SELECT o.target_id, o.a AS last_success, o.b AS next_success,
       CASE WHEN o.b IS NULL THEN (epoch_us(o.log_end) - epoch_us(o.a)) // 300000000
            ELSE (epoch_us(o.b) - epoch_us(o.a)) // 300000000 - 1 END AS missed_cycles,
       count(l.target_id) AS runs
FROM outages o
LEFT JOIN sync_cycle_log l ON l.target_id = o.target_id AND l.cycle_ts > o.a AND (o.b IS NULL OR l.cycle_ts < o.b)
GROUP BY ALL
UNION ALL
SELECT target_id, NULL, NULL, NULL, count(*) FROM sync_cycle_log
WHERE target_id NOT IN (SELECT target_id FROM good) GROUP BY target_id

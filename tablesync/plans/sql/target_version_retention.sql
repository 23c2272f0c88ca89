SELECT l.target_id, l.version, coalesce(l.outcome = 'ok', false) AS complete, l.size_bytes
FROM sync_cycle_log l
WHERE l.outcome IS DISTINCT FROM 'rejected'
  AND (SELECT count(DISTINCT n.version) FROM sync_cycle_log n
       WHERE n.target_id = l.target_id AND n.outcome = 'ok' AND n.version > l.version) >= 3
  AND NOT EXISTS (SELECT 1 FROM target_read r
                  WHERE r.target_id = l.target_id AND r.version = l.version AND r.closed_at IS NULL)

WITH s AS (
SELECT s.customer_id AS company_id, s.circuit_id, s.company_branch AS location_name, s.setup_address AS address
FROM corp_client_service s
WHERE EXISTS (SELECT 1 FROM corp_client c WHERE c.customer_id = s.customer_id AND c.status = 1)
),
r1 AS (SELECT trim(s.circuit_id, ' ') AS circuit_id, trim(s.company_id, ' ') AS company_id, trim(s.location_name, ' ') AS location_name, substring(s.address, 1, 500) AS address FROM s),
s_keys AS (SELECT rtrim(s.circuit_id, ' ') AS k, count(*) AS n FROM s WHERE s.circuit_id IS NOT NULL GROUP BY 1),
conflicts AS (
  SELECT count(*) AS n FROM r1 t JOIN s_keys ON s_keys.k = rtrim(t.circuit_id, ' ') WHERE s_keys.n > 1
),
s_single AS (SELECT s.* FROM s JOIN s_keys ON s_keys.k = rtrim(s.circuit_id, ' ') AND s_keys.n = 1),
updated AS (
  SELECT t.circuit_id AS circuit_id, trim(s.company_id, ' ') AS company_id, trim(s.location_name, ' ') AS location_name, substring(s.address, 1, 500) AS address FROM r1 t JOIN s_single s ON rtrim(s.circuit_id, ' ') = rtrim(t.circuit_id, ' ')
),
kept AS (
  SELECT t.circuit_id, t.company_id, t.location_name, t.address FROM r1 t
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE rtrim(s.circuit_id, ' ') = rtrim(t.circuit_id, ' '))
),
inserted AS (
  SELECT trim(s.circuit_id, ' ') AS circuit_id, trim(s.company_id, ' ') AS company_id, trim(s.location_name, ' ') AS location_name, substring(s.address, 1, 500) AS address FROM s
  WHERE NOT EXISTS (SELECT 1 FROM r1 t WHERE rtrim(s.circuit_id, ' ') = rtrim(t.circuit_id, ' '))
)
SELECT * FROM (
  SELECT * FROM updated UNION ALL SELECT * FROM kept UNION ALL SELECT * FROM inserted
) r2 WHERE (SELECT n FROM conflicts) = 0
UNION ALL
SELECT * FROM r1 WHERE (SELECT n FROM conflicts) > 0

WITH s AS (
SELECT e.employee_id, e.full_name, e.mobile_no, e.official_email, o.location_name, d.designation_name
FROM employment e
LEFT JOIN office_location o ON o.location_id = e.location_id
LEFT JOIN designation d ON d.designation_id = e.func_designation_id
WHERE e.employee_id <> 111
),
r1 AS (SELECT s.employee_id AS employee_id, s.full_name AS full_name, s.mobile_no AS mobile_no, s.official_email AS official_email, s.location_name AS location_name, s.designation_name AS designation_name FROM s),
s_keys AS (SELECT s.employee_id AS k, count(*) AS n FROM s WHERE s.employee_id IS NOT NULL GROUP BY 1),
conflicts AS (
  SELECT count(*) AS n FROM r1 t JOIN s_keys ON s_keys.k = t.employee_id WHERE s_keys.n > 1
),
s_single AS (SELECT s.* FROM s JOIN s_keys ON s_keys.k = s.employee_id AND s_keys.n = 1),
updated AS (
  SELECT t.employee_id AS employee_id, s.full_name AS full_name, s.mobile_no AS mobile_no, s.official_email AS official_email, s.location_name AS location_name, s.designation_name AS designation_name FROM r1 t JOIN s_single s ON s.employee_id = t.employee_id
),
kept AS (
  SELECT t.employee_id, t.full_name, t.mobile_no, t.official_email, t.location_name, t.designation_name FROM r1 t
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.employee_id = t.employee_id)
),
inserted AS (
  SELECT s.employee_id AS employee_id, s.full_name AS full_name, s.mobile_no AS mobile_no, s.official_email AS official_email, s.location_name AS location_name, s.designation_name AS designation_name FROM s
  WHERE NOT EXISTS (SELECT 1 FROM r1 t WHERE s.employee_id = t.employee_id)
)
SELECT * FROM (
  SELECT * FROM updated UNION ALL SELECT * FROM kept UNION ALL SELECT * FROM inserted
) r2 WHERE (SELECT n FROM conflicts) = 0
UNION ALL
SELECT * FROM r1 WHERE (SELECT n FROM conflicts) > 0

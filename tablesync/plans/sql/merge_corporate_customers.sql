WITH s AS (
SELECT customer_id AS company_id, company_name, contact_person, mobile AS contact_phone,
       email AS contact_email, status
FROM corp_client WHERE status = 1
),
r1 AS (SELECT trim(s.company_id, ' ') AS company_id, substring(trim(s.company_name, ' '), 1, 500) AS company_name, trim(s.contact_person, ' ') AS contact_person, trim(s.contact_phone, ' ') AS contact_phone, trim(s.contact_email, ' ') AS contact_email, s.status AS status FROM s),
s_keys AS (SELECT rtrim(s.company_id, ' ') AS k, count(*) AS n FROM s WHERE s.company_id IS NOT NULL GROUP BY 1),
conflicts AS (
  SELECT count(*) AS n FROM r1 t JOIN s_keys ON s_keys.k = rtrim(t.company_id, ' ') WHERE s_keys.n > 1
),
s_single AS (SELECT s.* FROM s JOIN s_keys ON s_keys.k = rtrim(s.company_id, ' ') AND s_keys.n = 1),
updated AS (
  SELECT trim(s.company_id, ' ') AS company_id, substring(trim(s.company_name, ' '), 1, 500) AS company_name, trim(s.contact_person, ' ') AS contact_person, trim(s.contact_phone, ' ') AS contact_phone, trim(s.contact_email, ' ') AS contact_email, s.status AS status FROM r1 t JOIN s_single s ON rtrim(s.company_id, ' ') = rtrim(t.company_id, ' ')
),
kept AS (
  SELECT t.company_id, t.company_name, t.contact_person, t.contact_phone, t.contact_email, t.status FROM r1 t
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE rtrim(s.company_id, ' ') = rtrim(t.company_id, ' '))
),
inserted AS (
  SELECT trim(s.company_id, ' ') AS company_id, substring(trim(s.company_name, ' '), 1, 500) AS company_name, trim(s.contact_person, ' ') AS contact_person, trim(s.contact_phone, ' ') AS contact_phone, trim(s.contact_email, ' ') AS contact_email, s.status AS status FROM s
  WHERE NOT EXISTS (SELECT 1 FROM r1 t WHERE rtrim(s.company_id, ' ') = rtrim(t.company_id, ' '))
)
SELECT * FROM (
  SELECT * FROM updated UNION ALL SELECT * FROM kept UNION ALL SELECT * FROM inserted
) r2 WHERE (SELECT n FROM conflicts) = 0
UNION ALL
SELECT * FROM r1 WHERE (SELECT n FROM conflicts) > 0

WITH flagged AS (
  SELECT e.employee_id, e.location_id, e.func_designation_id,
    e.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM office_location o WHERE o.location_id = e.location_id) AS no_office,
    e.func_designation_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM designation d WHERE d.designation_id = e.func_designation_id) AS no_desig
  FROM employment e
)
SELECT employee_id, location_id, func_designation_id,
       CASE WHEN no_office AND no_desig THEN 'both' WHEN no_office THEN 'location' ELSE 'designation' END AS missing
FROM flagged WHERE no_office OR no_desig

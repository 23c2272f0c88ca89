WITH emp AS (
SELECT e.employee_id, e.full_name, e.mobile_no, e.official_email, o.location_name, d.designation_name
FROM employment e
LEFT JOIN office_location o ON o.location_id = e.location_id
LEFT JOIN designation d ON d.designation_id = e.func_designation_id
WHERE e.employee_id <> 111
)
SELECT emp.*, c.records FROM emp
JOIN (SELECT employee_id, count(*) AS records FROM emp GROUP BY 1 HAVING count(*) >= 2) c
  ON c.employee_id = emp.employee_id

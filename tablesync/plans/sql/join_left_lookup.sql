SELECT e.employee_id, e.location_id, o.location_name, e.func_designation_id, d.designation_name
FROM employment e
LEFT JOIN office_location o ON o.location_id = e.location_id
LEFT JOIN designation d ON d.designation_id = e.func_designation_id

SELECT employee_id, full_name, mobile_no, official_email, location_id, func_designation_id
FROM employment WHERE employee_id <> 111

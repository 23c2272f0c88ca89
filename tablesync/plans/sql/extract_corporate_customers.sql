SELECT customer_id AS company_id, company_name, contact_person, mobile AS contact_phone,
       email AS contact_email, status
FROM corp_client WHERE status = 1

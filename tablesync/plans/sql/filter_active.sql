SELECT customer_id, company_name, contact_person, mobile, email, status FROM corp_client WHERE status = 1

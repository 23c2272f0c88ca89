SELECT customer_id, trim(customer_id, ' ') AS trimmed_id, trim(contact_person, ' ') AS contact_person,
       trim(mobile, ' ') AS mobile, trim(email, ' ') AS email
FROM corp_client

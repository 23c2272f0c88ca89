SELECT l.link_record_id, l.cust_record_id, l.link_id FROM customer_link l
WHERE NOT EXISTS (SELECT 1 FROM crm_customer c WHERE c.cust_record_id = l.cust_record_id)

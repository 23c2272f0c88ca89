-- Charges come from the links alone, equipment from the links' equipment rows.
SELECT c.cust_record_id, c.customer_id, c.customer_name,
       (SELECT count(*) FROM customer_link l WHERE l.cust_record_id = c.cust_record_id) AS links,
       (SELECT coalesce(sum(l.mrc), 0) FROM customer_link l WHERE l.cust_record_id = c.cust_record_id) AS monthly_charge,
       (SELECT coalesce(sum(e.quantity), 0) FROM customer_link l JOIN equipment e USING (link_record_id)
        WHERE l.cust_record_id = c.cust_record_id) AS equipment
FROM crm_customer c

SELECT customer_id, customer_name, address, mobile, email, is_without_onu FROM billing_customer

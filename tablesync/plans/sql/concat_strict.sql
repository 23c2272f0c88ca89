SELECT link_record_id, link_name || ' (' || link_id || ')' AS label FROM customer_link

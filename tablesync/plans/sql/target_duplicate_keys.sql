SELECT rtrim(customer_id, ' ') AS customer_id, rtrim(link_id, ' ') AS link_id, count(*) AS row_count
FROM inv_customer_link GROUP BY 1, 2 HAVING count(*) >= 2

SELECT 'billing_customer' AS table_name, lower(rtrim(customer_id, ' ')) AS folded, count(DISTINCT customer_id) AS variants,
       count(*) AS row_count, count(DISTINCT rtrim(customer_id, ' ')) = 1 AS trailing_only
FROM billing_customer WHERE customer_id IS NOT NULL
GROUP BY lower(rtrim(customer_id, ' ')) HAVING count(DISTINCT customer_id) >= 2
UNION ALL
SELECT 'corp_client' AS table_name, lower(rtrim(customer_id, ' ')) AS folded, count(DISTINCT customer_id) AS variants,
       count(*) AS row_count, count(DISTINCT rtrim(customer_id, ' ')) = 1 AS trailing_only
FROM corp_client WHERE customer_id IS NOT NULL
GROUP BY lower(rtrim(customer_id, ' ')) HAVING count(DISTINCT customer_id) >= 2
UNION ALL
SELECT 'customer_link' AS table_name, lower(rtrim(link_id, ' ')) AS folded, count(DISTINCT link_id) AS variants,
       count(*) AS row_count, count(DISTINCT rtrim(link_id, ' ')) = 1 AS trailing_only
FROM customer_link WHERE link_id IS NOT NULL
GROUP BY lower(rtrim(link_id, ' ')) HAVING count(DISTINCT link_id) >= 2

SELECT lower(trim(l.location_name, ' ')) AS zone, e.item_code,
       count(DISTINCT e.link_record_id) AS links, CAST(sum(coalesce(e.quantity, 0)) AS BIGINT) AS quantity
FROM equipment e JOIN customer_link l ON l.link_record_id = e.link_record_id
GROUP BY ALL

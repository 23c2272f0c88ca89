WITH pairs AS (
  SELECT link_record_id, location_type, count(*) AS row_count FROM link_service
  WHERE location_type IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT p.link_record_id, p.location_type, p.row_count,
       NOT EXISTS (
         SELECT 1 FROM link_service a JOIN link_service b
           ON a.link_record_id = b.link_record_id AND a.location_type = b.location_type
         WHERE a.link_record_id = p.link_record_id AND a.location_type = p.location_type
           AND (a.address IS DISTINCT FROM b.address OR a.contact_person_name IS DISTINCT FROM b.contact_person_name
                OR a.contact_no IS DISTINCT FROM b.contact_no)
       ) AS exact_copies
FROM pairs p

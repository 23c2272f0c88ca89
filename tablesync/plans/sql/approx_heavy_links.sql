WITH counts AS (SELECT link_record_id, count(*) AS n FROM equipment GROUP BY 1)
SELECT link_record_id, n / (SELECT sum(n) FROM counts)::DOUBLE AS share_estimate
FROM counts WHERE n / (SELECT sum(n) FROM counts)::DOUBLE >= 0.01

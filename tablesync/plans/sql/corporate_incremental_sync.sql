-- A row holds the newest of its client's month-end states that were active.
WITH monthly AS (
    SELECT trim(customer_id, ' ') AS company_id, date_trunc('month', changed_at)::DATE AS written_month,
           arg_max({'name': company_name, 'person': contact_person, 'phone': mobile, 'mail': email, 'status': status},
                   (changed_at, change_no)) AS v
    FROM source_change WHERE source_table = 'corp_client' GROUP BY ALL)
SELECT company_id, left(trim(v.name, ' '), 500), trim(v.person, ' '), trim(v.phone, ' '), trim(v.mail, ' '), v.status, written_month
FROM monthly WHERE v.status = 1
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY written_month DESC) = 1

WITH declared(table_name, column_name, declared_type) AS (VALUES
  ('crm_customer', 'cust_record_id', 'bigint'),
  ('crm_customer', 'customer_id', 'string'),
  ('crm_customer', 'customer_name', 'string'),
  ('crm_customer', 'customer_address', 'string'),
  ('customer_link', 'link_record_id', 'bigint'),
  ('customer_link', 'cust_record_id', 'bigint'),
  ('customer_link', 'link_id', 'string'),
  ('customer_link', 'link_name', 'string'),
  ('customer_link', 'location_name', 'string'),
  ('customer_link', 'service_id', 'int'),
  ('customer_link', 'otc', 'decimal(12,2)'),
  ('customer_link', 'mrc', 'decimal(12,2)'),
  ('link_service', 'link_record_id', 'bigint'),
  ('link_service', 'location_type', 'int'),
  ('link_service', 'address', 'string'),
  ('link_service', 'contact_person_name', 'string'),
  ('link_service', 'contact_no', 'string'),
  ('equipment', 'link_record_id', 'bigint'),
  ('equipment', 'item_code', 'string'),
  ('equipment', 'quantity', 'int'),
  ('equipment', 'location_type', 'int'),
  ('employment', 'employee_id', 'bigint'),
  ('employment', 'full_name', 'string'),
  ('employment', 'mobile_no', 'string'),
  ('employment', 'official_email', 'string'),
  ('employment', 'location_id', 'int'),
  ('employment', 'func_designation_id', 'int'),
  ('office_location', 'location_id', 'int'),
  ('office_location', 'location_name', 'string'),
  ('designation', 'designation_id', 'int'),
  ('designation', 'designation_name', 'string'),
  ('billing_customer', 'customer_id', 'string'),
  ('billing_customer', 'customer_name', 'string'),
  ('billing_customer', 'address', 'string'),
  ('billing_customer', 'mobile', 'string'),
  ('billing_customer', 'email', 'string'),
  ('billing_customer', 'is_without_onu', 'boolean'),
  ('billing_customer_feed', 'cycle_ts', 'timestamp'),
  ('billing_customer_feed', 'loaded_at', 'timestamp'),
  ('billing_customer_feed', 'customer_id', 'string'),
  ('billing_customer_feed', 'customer_name', 'string'),
  ('billing_customer_feed', 'address', 'string'),
  ('billing_customer_feed', 'mobile', 'string'),
  ('billing_customer_feed', 'email', 'string'),
  ('billing_customer_feed', 'is_without_onu', 'boolean'),
  ('corp_client', 'customer_id', 'string'),
  ('corp_client', 'company_name', 'string'),
  ('corp_client', 'contact_person', 'string'),
  ('corp_client', 'mobile', 'string'),
  ('corp_client', 'email', 'string'),
  ('corp_client', 'status', 'int'),
  ('corp_client_service', 'customer_id', 'string'),
  ('corp_client_service', 'circuit_id', 'string'),
  ('corp_client_service', 'company_branch', 'string'),
  ('corp_client_service', 'setup_address', 'string'),
  ('inv_customer_link', 'location_name', 'string'),
  ('inv_customer_link', 'link_id', 'string'),
  ('inv_customer_link', 'customer_id', 'string'),
  ('inv_customer_link', 'customer_name', 'string'),
  ('inv_customer_link', 'link_name', 'string'),
  ('inv_customer_link', 'customer_address', 'string'),
  ('inv_customer_link', 'contact', 'string')
),
found AS (
  SELECT table_name, column_name,
         CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'INTEGER' THEN 'int'
              WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'BOOLEAN' THEN 'boolean'
              WHEN data_type = 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
              WHEN data_type LIKE 'DECIMAL%' THEN lower(replace(data_type, ' ', ''))
              ELSE lower(data_type) END AS found_type
  FROM information_schema.columns
  WHERE table_name IN (SELECT DISTINCT table_name FROM declared)
)
SELECT d.table_name, d.column_name, d.declared_type, f.found_type,
       coalesce(f.found_type = d.declared_type, false) AS ok
FROM declared d
LEFT JOIN found f ON f.table_name = d.table_name AND lower(f.column_name) = lower(d.column_name)
UNION ALL
SELECT f.table_name, f.column_name, NULL, f.found_type, false
FROM found f
WHERE NOT EXISTS (SELECT 1 FROM declared d WHERE d.table_name = f.table_name
                  AND lower(d.column_name) = lower(f.column_name))

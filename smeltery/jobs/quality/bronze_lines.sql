-- Every bronze row of every table, its line number and source values as one text.
SELECT table_name, ingest_datetime, file_name,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (ingest_datetime, file_name))))::VARCHAR AS line
FROM (
    SELECT 'crm_customers' AS table_name, * FROM crm_customers
    UNION ALL BY NAME SELECT 'crm_products' AS table_name, * FROM crm_products
    UNION ALL BY NAME SELECT 'crm_sales' AS table_name, * FROM crm_sales
    UNION ALL BY NAME SELECT 'erp_customers' AS table_name, * FROM erp_customers
    UNION ALL BY NAME SELECT 'erp_locations' AS table_name, * FROM erp_locations
    UNION ALL BY NAME SELECT 'erp_categories' AS table_name, * FROM erp_categories
)

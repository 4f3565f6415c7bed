-- Every CRM bronze row: whether cleansing keeps it, and the outcome of `valid_date`.
SELECT 'crm_customers' AS table_name, ingest_datetime, file_name,
       cst_id IS NOT NULL AND cst_create_date IS NOT NULL AS usable,
       cst_create_date >= DATE '2025-01-01' AS valid
FROM crm_customers
UNION ALL
SELECT 'crm_products', ingest_datetime, file_name, prd_start_dt IS NOT NULL,
       prd_start_dt >= DATE '2002-01-01'
FROM crm_products
UNION ALL
SELECT 'crm_sales', ingest_datetime, file_name, sls_order_dt IS NOT NULL,
       days[1] >= DATE '2013-01-01'
FROM dated_sales

-- Every bronze row with its silver key as text, and whether cleansing keeps it.
SELECT 'crm_customers' AS table_name, cst_id::VARCHAR AS key_value,
       cst_id IS NOT NULL AND cst_create_date IS NOT NULL AS usable,
       ingest_datetime, file_name, line_no
FROM crm_customers
UNION ALL
SELECT 'crm_products', prd_key[7:], prd_start_dt IS NOT NULL, ingest_datetime, file_name, line_no
FROM crm_products
UNION ALL
SELECT 'crm_sales', sls_ord_num, sls_order_dt IS NOT NULL, ingest_datetime, file_name, line_no
FROM crm_sales
UNION ALL
SELECT 'erp_customers', cid, true, ingest_datetime, file_name, line_no FROM erp_customers
UNION ALL
SELECT 'erp_locations', replace(cid, '-', ''), true, ingest_datetime, file_name, line_no
FROM erp_locations
UNION ALL
SELECT 'erp_categories', id, true, ingest_datetime, file_name, line_no FROM erp_categories

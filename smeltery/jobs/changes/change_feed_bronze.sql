WITH raw_rows AS (
    SELECT 'crm_customers' AS table_name, cst_id::VARCHAR AS key_value,
           file_name, line_no, ingest_datetime
    FROM crm_customers
    UNION ALL SELECT 'crm_products', prd_key, file_name, line_no, ingest_datetime FROM crm_products
    UNION ALL SELECT 'crm_sales', sls_ord_num, file_name, line_no, ingest_datetime FROM crm_sales
    UNION ALL SELECT 'erp_customers', cid, file_name, line_no, ingest_datetime FROM erp_customers
    UNION ALL SELECT 'erp_locations', cid, file_name, line_no, ingest_datetime FROM erp_locations
    UNION ALL SELECT 'erp_categories', id, file_name, line_no, ingest_datetime FROM erp_categories
)
SELECT table_name, if(ingest_datetime < TIMESTAMPTZ '2025-07-01 00:00:00+00', 1, 3) AS change_no,
       'insert' AS change_type, * EXCLUDE (table_name)
FROM raw_rows
UNION ALL
SELECT table_name, 2, 'delete', * EXCLUDE (table_name)
FROM raw_rows
WHERE ingest_datetime < TIMESTAMPTZ '2025-04-01 00:00:00+00'

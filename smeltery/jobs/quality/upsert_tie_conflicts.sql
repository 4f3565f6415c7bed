WITH sent AS (
    SELECT 'crm_customers' AS table_name, cst_id::VARCHAR AS key_value, ingest_datetime, file_name,
           json_array(*COLUMNS('^cst_')) AS variant
    FROM cleansed_customers
    UNION ALL
    SELECT 'crm_products', prd_sk, ingest_datetime, file_name, json_array(*COLUMNS('^pro?d_'))
    FROM cleansed_products
    UNION ALL
    SELECT 'erp_customers', cid, ingest_datetime, file_name, json_array(gender, birthday)
    FROM cleansed_profiles
    UNION ALL
    SELECT 'erp_locations', cid, ingest_datetime, file_name, json_array(country)
    FROM cleansed_locations
    UNION ALL
    SELECT 'erp_categories', id, ingest_datetime, file_name, json_array(cat, subcat, maintenance)
    FROM erp_categories
)
SELECT table_name, key_value, ingest_datetime, file_name, count(*) AS row_count,
       count(DISTINCT variant) AS variants,
       row_number() OVER (PARTITION BY table_name, key_value
                          ORDER BY ingest_datetime DESC, file_name DESC) = 1 AS decides_silver
FROM sent
GROUP BY table_name, key_value, ingest_datetime, file_name
QUALIFY variants > 1

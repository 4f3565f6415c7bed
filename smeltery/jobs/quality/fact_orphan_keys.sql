WITH orphans AS (
    SELECT 'customer' AS dimension, sls_cust_id::VARCHAR AS key_value, sls_sales,
           CASE WHEN sls_cust_id IS NULL THEN 'null_key'
                WHEN sls_cust_id IN (SELECT cst_id FROM crm_customers) THEN 'dropped'
                ELSE 'unknown' END AS reason
    FROM silver_crm_sales
    ANTI JOIN silver_crm_customers ON cst_id = sls_cust_id
    UNION ALL
    SELECT 'product', sls_prd_key, sls_sales,
           CASE WHEN sls_prd_key IS NULL THEN 'null_key'
                WHEN sls_prd_key IN (SELECT prd_sk FROM silver_crm_products) THEN 'ended'
                WHEN sls_prd_key IN (SELECT prd_key[7:] FROM crm_products) THEN 'dropped'
                ELSE 'unknown' END
    FROM silver_crm_sales
    ANTI JOIN gold_dim_products ON product_key_number = sls_prd_key
)
SELECT dimension, key_value, reason, count(*) AS order_count, coalesce(sum(sls_sales), 0) AS sales
FROM orphans
GROUP BY ALL

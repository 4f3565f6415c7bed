SELECT sls_cust_id AS customer_id, min(ingest_datetime) AS first_sale_at, known_at,
       count(DISTINCT [sls_ord_num]) AS early_orders,
       (epoch_us(known_at) - epoch_us(first_sale_at)) // 1000000 AS wait_seconds
FROM cleansed_sales
LEFT JOIN (SELECT cst_id, min(ingest_datetime) AS known_at FROM cleansed_customers GROUP BY cst_id)
    ON cst_id = sls_cust_id
WHERE sls_cust_id IS NOT NULL AND (known_at IS NULL OR ingest_datetime < known_at)
GROUP BY sls_cust_id, known_at

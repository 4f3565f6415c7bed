SELECT f.*,
       CASE WHEN customer_key IS NULL THEN 'unresolved'
            WHEN known_at > ingest_datetime THEN 'repaired' ELSE 'direct' END AS status
FROM gold_facts_sales f
JOIN silver_crm_sales ON sls_ord_num IS NOT DISTINCT FROM order_number
LEFT JOIN (SELECT cst_id, min(ingest_datetime) AS known_at FROM cleansed_customers GROUP BY cst_id)
    ON cst_id = customer_key

SELECT sls_ord_num, sls_cust_id, sls_order_dt, sls_sales, ingest_datetime,
       version_no, cst_key, cst_marital_status, cst_gndr
FROM silver_crm_sales
LEFT JOIN customer_history_type2
    ON cst_id = sls_cust_id
   AND valid_from <= ingest_datetime
   AND (valid_to IS NULL OR ingest_datetime < valid_to)

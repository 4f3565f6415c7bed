-- Usable sales rows, cleansed, before the upsert.
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       days[1] AS sls_order_dt, days[2] AS sls_ship_dt, days[3] AS sls_due_dt,
       sls_sales, sls_quantity, sls_price, file_name, line_no, ingest_datetime
FROM dated_sales raw
WHERE raw.sls_order_dt IS NOT NULL

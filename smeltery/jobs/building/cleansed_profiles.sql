-- ERP customer rows, cleansed, before the upsert.
SELECT cid, gen AS gender,
       CASE WHEN bdate BETWEEN DATE '1924-01-01' AND DATE '2026-02-01' THEN bdate END AS birthday,
       cid[4:] AS cid_no, file_name, line_no, ingest_datetime
FROM erp_customers

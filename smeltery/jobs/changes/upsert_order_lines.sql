SELECT DISTINCT ON (sls_ord_num, sls_prd_key) * EXCLUDE (line_no)
FROM cleansed_sales
ORDER BY ingest_datetime DESC, file_name DESC, line_no DESC

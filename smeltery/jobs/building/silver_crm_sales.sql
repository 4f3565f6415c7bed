SELECT DISTINCT ON (sls_ord_num) * EXCLUDE (line_no), DATE '2026-02-01' AS dwd_date
FROM cleansed_sales
ORDER BY ingest_datetime DESC, file_name DESC, line_no DESC

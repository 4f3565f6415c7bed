SELECT DISTINCT ON (cst_id) * EXCLUDE (line_no), DATE '2026-02-01' AS dwd_date
FROM cleansed_customers
ORDER BY ingest_datetime DESC, file_name DESC, line_no DESC

SELECT DISTINCT ON (prd_sk) * EXCLUDE (file_name, line_no, ingest_datetime),
       rank() OVER (PARTITION BY prd_sk
                    ORDER BY ingest_datetime DESC, file_name DESC, line_no DESC) > 1
           AS late_row_ignored
FROM cleansed_products
ORDER BY prd_start_dt DESC, ingest_datetime DESC, file_name DESC, line_no DESC

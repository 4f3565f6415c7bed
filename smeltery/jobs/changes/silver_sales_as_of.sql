WITH earlier AS (
    SELECT DISTINCT ON (sls_ord_num) * EXCLUDE (line_no)
    FROM cleansed_sales
    WHERE ingest_datetime < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    ORDER BY ingest_datetime DESC, file_name DESC, line_no DESC
), changed AS (
    SELECT COLUMNS('^sls_') FROM earlier EXCEPT SELECT COLUMNS('^sls_') FROM silver_crm_sales
)
SELECT e.*,
       EXISTS (SELECT 1 FROM changed c WHERE c.sls_ord_num IS NOT DISTINCT FROM e.sls_ord_num)
           AS changed_since
FROM earlier e

WITH verdicts AS (
    SELECT ingest_datetime, file_name, count(*) FILTER (usable) AS checked_rows,
           count(*) FILTER (usable AND valid IS NOT TRUE) AS failing_rows,
           20 * failing_rows <= checked_rows AS accepted
    FROM date_checks
    WHERE table_name = 'crm_sales'
    GROUP BY ingest_datetime, file_name
), winners AS (
    SELECT DISTINCT ON (sls_ord_num) ingest_datetime, file_name, line_no
    FROM cleansed_sales
    JOIN verdicts USING (ingest_datetime, file_name)
    WHERE accepted
    ORDER BY ingest_datetime DESC, file_name DESC, line_no DESC
)
SELECT verdicts.*, count(line_no) AS silver_rows
FROM verdicts
LEFT JOIN winners USING (ingest_datetime, file_name)
GROUP BY ALL

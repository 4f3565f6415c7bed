WITH erased_ids AS (
    SELECT customer_key FROM gold_facts_sales
    WHERE customer_key IS NOT NULL
    GROUP BY ALL HAVING max(sales_oder_date) < DATE '2021-02-01'
), personal AS (
    SELECT *, nullif(upper(regexp_replace(raw_number, '[^A-Za-z0-9]', '', 'g')), '') AS number
    FROM (
        SELECT 'crm_customers' AS table_name, cst_id, cst_key AS raw_number,
               cst_id::VARCHAR AS key_value,
               cst_id IS NOT NULL AND cst_create_date IS NOT NULL AS usable,
               ingest_datetime, file_name, line_no
        FROM crm_customers
        UNION ALL
        SELECT 'erp_customers', NULL, cid, cid, true, ingest_datetime, file_name, line_no
        FROM erp_customers
        UNION ALL
        SELECT 'erp_locations', NULL, cid, replace(cid, '-', ''), true,
               ingest_datetime, file_name, line_no
        FROM erp_locations
    )
), erased_numbers AS (
    SELECT number FROM personal
    WHERE cst_id IS NOT NULL AND number IS NOT NULL
    GROUP BY number HAVING bool_and(cst_id IN (FROM erased_ids))
), judged AS (
    SELECT *, (cst_id IN (FROM erased_ids) OR number IN (FROM erased_numbers)
               OR table_name != 'crm_customers' AND number[4:] IN (FROM erased_numbers))
              IS TRUE AS erased
    FROM personal
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, key_value, usable, erased
        ORDER BY ingest_datetime DESC, file_name DESC, line_no DESC
    ) AS place
    FROM judged
)
SELECT table_name, ingest_datetime, file_name, count(*) FILTER (erased) AS erased_rows,
       count(*) FILTER (NOT erased) AS bronze_rows,
       count(*) FILTER (usable AND NOT erased AND place = 1) AS silver_rows
FROM ranked
GROUP BY ALL

WITH first_rows AS (
    SELECT DISTINCT ON (cst_id) *
    FROM cleansed_customers
    ORDER BY ingest_datetime, file_name, line_no
), members AS (
    SELECT row_number() OVER (ORDER BY ingest_datetime, file_name, line_no) AS customer_sk,
           cst_id AS customer_id, ingest_datetime AS first_loaded_at
    FROM first_rows
    UNION ALL
    SELECT 0, NULL, NULL
)
SELECT members.*, coalesce(orders, 0) AS fact_rows
FROM members
LEFT JOIN (SELECT customer_key, count(*) AS orders FROM gold_facts_sales GROUP BY ALL)
    ON customer_key IS NOT DISTINCT FROM customer_id

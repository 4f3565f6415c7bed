WITH products_then AS (
    SELECT DISTINCT ON (prd_sk) *
    FROM cleansed_products
    WHERE ingest_datetime < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    ORDER BY ingest_datetime DESC, file_name DESC, line_no DESC
), categories_then AS (
    SELECT DISTINCT ON (id) *
    FROM erp_categories
    WHERE ingest_datetime < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    ORDER BY ingest_datetime DESC, file_name DESC, line_no DESC
), dimension_then AS (
    SELECT prd_id, prd_key, prd_nm, prd_sk, prd_cost, prd_line, prd_start_dt, prd_end_dt,
           prod_cat_sk, cat, subcat, maintenance
    FROM products_then
    LEFT JOIN categories_then ON id = prod_cat_sk
    WHERE prd_end_dt IS NULL
), differences AS (
    SELECT *, true AS is_new FROM (FROM gold_dim_products EXCEPT FROM dimension_then)
    UNION ALL
    SELECT *, false FROM (FROM dimension_then EXCEPT FROM gold_dim_products)
)
SELECT * EXCLUDE (is_new),
       CASE WHEN count(*) OVER (PARTITION BY product_key_number) = 1
            THEN if(is_new, 'insert', 'delete')
            ELSE if(is_new, 'update_postimage', 'update_preimage') END AS change_type
FROM differences

WITH costed AS (
    SELECT *, (SELECT arg_max(prd_cost, valid_from) FROM product_version_ranges
               WHERE prd_sk = sls_prd_key AND valid_from <= sls_order_dt) AS unit_cost
    FROM upsert_order_lines
    WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL
      AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL
)
SELECT sls_prd_key AS product_key, year(sls_order_dt)::INTEGER AS order_year,
       count(unit_cost) AS costed_lines, count(*) - count(unit_cost) AS uncosted_lines,
       sum(sls_sales) FILTER (unit_cost IS NOT NULL) AS sales,
       sum(sls_quantity::BIGINT * unit_cost)::DOUBLE AS cost, sales - cost AS margin
FROM costed
GROUP BY product_key, order_year

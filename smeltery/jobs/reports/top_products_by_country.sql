SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY units DESC, product_key)::INTEGER
           AS position,
       * EXCLUDE (country)
FROM (SELECT country, product_key, product_name, count(*) AS order_count,
             coalesce(sum(sales_quantity), 0)::BIGINT AS units, coalesce(sum(sales), 0) AS sales
      FROM sales_wide_export
      WHERE product_key IN (SELECT product_key_number FROM gold_dim_products)
      GROUP BY ALL)
QUALIFY position <= 10

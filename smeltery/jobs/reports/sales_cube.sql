SELECT grouping(order_year, country, category)::INTEGER AS level, order_year, country, category,
       count(*) AS order_count, count(DISTINCT customer_key) AS buyers,
       coalesce(sum(sales_quantity), 0)::BIGINT AS units, coalesce(sum(sales), 0) AS sales
FROM sales_wide_export
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0

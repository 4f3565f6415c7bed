SELECT country, order_year, count(*) AS order_count,
       count(*) FILTER (sales_ship_date > sales_due_date) AS late_orders,
       late_orders / order_count AS late_share, avg(days) AS mean_days,
       list(days ORDER BY days)[(50 * count(*) + 99) // 100] AS median_days,
       list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_days
FROM (SELECT *, (sales_ship_date - sales_oder_date)::INTEGER AS days FROM sales_wide_export)
WHERE days >= 0 AND sales_due_date IS NOT NULL
GROUP BY country, order_year

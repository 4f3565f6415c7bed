WITH months AS (
    SELECT category, CAST(date_trunc('month', sales_oder_date) AS DATE) AS order_month,
           count(*) AS order_count, coalesce(sum(sales), 0) AS sales
    FROM sales_wide_export
    WHERE sales_oder_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       sum(e.sales) FILTER (year(e.order_month) = year(m.order_month)) AS year_to_date,
       sum(e.sales) FILTER (date_diff('month', e.order_month, m.order_month) <= 2)
           AS trailing_3_months,
       sum(e.sales) FILTER (date_diff('month', e.order_month, m.order_month) = 12)
           AS prior_year_sales
FROM months m
JOIN months e ON e.category IS NOT DISTINCT FROM m.category AND e.order_month <= m.order_month
GROUP BY ALL

SELECT customer_id, country, count(customer_key) AS order_count,
       count(DISTINCT product_key) AS product_count, coalesce(sum(sales), 0) AS sales,
       min(sales_oder_date) AS first_order_date, max(sales_oder_date) AS last_order_date,
       (DATE '2026-02-01' - last_order_date)::INTEGER AS recency_days,
       nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM gold_dim_customers
LEFT JOIN (SELECT *, sales_oder_date - lag(sales_oder_date)
                         OVER (PARTITION BY customer_key ORDER BY sales_oder_date) AS gap
           FROM gold_facts_sales) ON customer_key = customer_id
GROUP BY customer_id, country

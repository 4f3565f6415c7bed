WITH orders AS (
    SELECT customer_key, sales_oder_date,
           date_trunc('month', min(sales_oder_date) OVER (PARTITION BY customer_key))::DATE
               AS cohort_month
    FROM gold_facts_sales
    WHERE customer_key IS NOT NULL AND sales_oder_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM orders GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, sales_oder_date)::INTEGER AS months_since,
       count(DISTINCT customer_key) AS active_customers, count(*) AS order_count, cohort_size,
       active_customers / cohort_size AS retention
FROM orders
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size

SELECT sls_order_dt AS order_date, count(*) AS order_count,
       coalesce(sum(sls_quantity), 0)::BIGINT AS units, coalesce(sum(sls_sales), 0) AS sales
FROM silver_crm_sales
GROUP BY order_date

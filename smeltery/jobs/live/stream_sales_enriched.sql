SELECT s.* EXCLUDE (sls_ship_dt, sls_due_dt, sls_price), customer_id AS customer_key, country,
       product_name, product_line, category
FROM cleansed_sales s
LEFT JOIN gold_dim_customers ON customer_id = sls_cust_id
LEFT JOIN gold_dim_products ON product_key_number = sls_prd_key

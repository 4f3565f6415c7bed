SELECT f.*, CAST(year(sales_oder_date) AS INTEGER) AS order_year,
       customer_number, first_name, last_name, marital_status, gender, country, birth_date,
       product_name, product_line, product_cost, category, sub_category
FROM gold_facts_sales f
LEFT JOIN gold_dim_customers ON customer_id = customer_key
LEFT JOIN gold_dim_products ON product_key_number = product_key

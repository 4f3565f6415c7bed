SELECT sls_ord_num AS order_number, sls_prd_key AS product_key,
       (SELECT cst_id FROM silver_crm_customers WHERE cst_id = sls_cust_id) AS customer_key,
       sls_order_dt AS sales_oder_date, sls_ship_dt AS sales_ship_date,
       sls_due_dt AS sales_due_date, sls_sales AS sales, sls_quantity AS sales_quantity,
       sls_price AS sale_price
FROM silver_crm_sales

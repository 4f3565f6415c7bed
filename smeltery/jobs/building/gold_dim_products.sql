SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name,
       prd_sk AS product_key_number, prd_cost AS product_cost, prd_line AS product_line,
       prd_start_dt AS start_date, prd_end_dt AS end_date, prod_cat_sk AS category_id,
       category, sub_category, "Maintenance" AS maintainance
FROM (SELECT * FROM silver_crm_products WHERE prd_end_dt IS NULL)
LEFT JOIN silver_erp_categories ON id = prod_cat_sk

SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name,
       cst_lastname AS last_name, cst_marital_status AS marital_status,
       (SELECT country FROM silver_erp_locations WHERE cid = cst_key) AS country,
       cst_gndr AS gender,
       (SELECT birthday FROM silver_erp_customers WHERE cid = cst_key) AS birth_date,
       cst_create_date AS created_date
FROM silver_crm_customers

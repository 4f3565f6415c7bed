-- The declared columns of each feed.
SELECT feed, column_type, unnest(names) AS column_name
FROM (VALUES
    ('crm_customers', 'bigint', ['cst_id']),
    ('crm_customers', 'date', ['cst_create_date']),
    ('crm_customers', 'string',
     ['cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr']),
    ('crm_products', 'bigint', ['prd_id']),
    ('crm_products', 'int', ['prd_cost']),
    ('crm_products', 'date', ['prd_start_dt', 'prd_end_dt']),
    ('crm_products', 'string', ['prd_key', 'prd_nm', 'prd_line']),
    ('crm_sales', 'bigint', ['sls_cust_id']),
    ('crm_sales', 'int', ['sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_quantity']),
    ('crm_sales', 'double', ['sls_sales', 'sls_price']),
    ('crm_sales', 'string', ['sls_ord_num', 'sls_prd_key']),
    ('erp_customers', 'date', ['bdate']),
    ('erp_customers', 'string', ['cid', 'gen']),
    ('erp_locations', 'string', ['cid', 'cntry']),
    ('erp_categories', 'string', ['id', 'cat', 'subcat', 'maintenance'])
) AS declared (feed, column_type, names)

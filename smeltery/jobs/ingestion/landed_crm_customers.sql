-- The customer files as typed rows.
SELECT cell['cst_id']::BIGINT AS cst_id, cell['cst_key'] AS cst_key,
       cell['cst_firstname'] AS cst_firstname, cell['cst_lastname'] AS cst_lastname,
       cell['cst_marital_status'] AS cst_marital_status, cell['cst_gndr'] AS cst_gndr,
       cell['cst_create_date']::DATE AS cst_create_date, _rescued_data, file_name, line_no
FROM landed_records WHERE feed = 'crm_customers'

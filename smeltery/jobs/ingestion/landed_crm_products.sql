-- The product files as typed rows.
SELECT cell['prd_id']::BIGINT AS prd_id, cell['prd_key'] AS prd_key, cell['prd_nm'] AS prd_nm,
       cell['prd_cost']::INTEGER AS prd_cost, cell['prd_line'] AS prd_line,
       cell['prd_start_dt']::DATE AS prd_start_dt, cell['prd_end_dt']::DATE AS prd_end_dt,
       _rescued_data, file_name, line_no
FROM landed_records WHERE feed = 'crm_products'

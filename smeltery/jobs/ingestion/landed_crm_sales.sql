-- The sales files as typed rows.
SELECT cell['sls_ord_num'] AS sls_ord_num, cell['sls_prd_key'] AS sls_prd_key,
       cell['sls_cust_id']::BIGINT AS sls_cust_id, cell['sls_order_dt']::INTEGER AS sls_order_dt,
       cell['sls_ship_dt']::INTEGER AS sls_ship_dt, cell['sls_due_dt']::INTEGER AS sls_due_dt,
       cell['sls_sales']::DOUBLE AS sls_sales, cell['sls_quantity']::INTEGER AS sls_quantity,
       cell['sls_price']::DOUBLE AS sls_price, _rescued_data, file_name, line_no
FROM landed_records WHERE feed = 'crm_sales'

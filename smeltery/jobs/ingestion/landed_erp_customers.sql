-- The ERP customer files as typed rows.
SELECT cell['cid'] AS cid, cell['bdate']::DATE AS bdate, cell['gen'] AS gen,
       _rescued_data, file_name, line_no
FROM landed_records WHERE feed = 'erp_customers'

-- The location files as rows.
SELECT cell['cid'] AS cid, cell['cntry'] AS cntry, _rescued_data, file_name, line_no
FROM landed_records WHERE feed = 'erp_locations'

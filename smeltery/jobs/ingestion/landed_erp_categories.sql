-- The category files as rows.
SELECT cell['id'] AS id, cell['cat'] AS cat, cell['subcat'] AS subcat,
       cell['maintenance'] AS maintenance, _rescued_data, file_name, line_no
FROM landed_records WHERE feed = 'erp_categories'

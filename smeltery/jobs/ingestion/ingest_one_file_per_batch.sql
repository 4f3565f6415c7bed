SELECT row_number() OVER (ORDER BY file_name) AS batch_no, file_name, count(*) AS rows_loaded,
       CAST(sum(count(*)) OVER (ORDER BY file_name) AS BIGINT) AS rows_so_far
FROM data_lines
WHERE feed = 'crm_sales'
GROUP BY file_name

WITH winners AS (
    SELECT DISTINCT ON (sls_ord_num) *
    FROM landed_crm_sales
    WHERE sls_order_dt IS NOT NULL
    ORDER BY file_name DESC, line_no DESC
)
SELECT file_name, count(b.line_no) AS bronze_rows, count(b._rescued_data) AS rescued_rows,
       count(w.line_no) AS silver_rows, coalesce(sum(w.sls_quantity), 0)::BIGINT AS silver_quantity
FROM (SELECT DISTINCT file_name FROM landing_lines WHERE feed = 'crm_sales')
LEFT JOIN landed_crm_sales b USING (file_name)
LEFT JOIN winners w USING (file_name, line_no)
GROUP BY file_name

WITH rescued AS (
    SELECT file_name, line_no,
           any_value(text) FILTER (column_name = 'sls_channel') AS sls_channel,
           '{' || string_agg(to_json(column_name) || ':' || to_json(text), ',' ORDER BY position)
                      FILTER (column_name <> 'sls_channel') || '}' AS remaining
    FROM checked_values
    WHERE feed = 'crm_sales' AND NOT fits
    GROUP BY file_name, line_no
)
SELECT s.* EXCLUDE (_rescued_data, file_name, line_no), sls_channel,
       remaining AS _rescued_data, file_name
FROM landed_crm_sales s
LEFT JOIN rescued USING (file_name, line_no)

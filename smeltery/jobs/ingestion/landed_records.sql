-- One row per data line: the texts that fit their columns, and the rest as JSON.
SELECT feed, file_name, line_no,
       map_from_entries(list((column_name, text)) FILTER (fits)) AS cell,
       '{' || string_agg(to_json(column_name) || ':' || to_json(text), ',' ORDER BY position)
                  FILTER (NOT fits) || '}' AS _rescued_data
FROM data_lines
LEFT JOIN checked_values USING (feed, file_name, line_no)
GROUP BY feed, file_name, line_no

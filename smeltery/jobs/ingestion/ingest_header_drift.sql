WITH headers AS (
    SELECT feed, file_name, list(column_name ORDER BY position) AS names,
           first(names) OVER (PARTITION BY feed ORDER BY file_name) AS expected
    FROM header_columns
    GROUP BY feed, file_name
), lengths AS (
    SELECT feed, file_name, count(d.line_no) AS data_lines,
           count(*) FILTER (len(d.fields) < len(h.fields)) AS short_lines,
           count(*) FILTER (len(d.fields) > len(h.fields)) AS long_lines
    FROM split_lines h
    LEFT JOIN data_lines d USING (feed, file_name)
    WHERE h.is_header
    GROUP BY feed, file_name
)
SELECT feed, file_name,
       coalesce(array_to_string(list_sort([n FOR n IN expected IF n NOT IN names]), ','), '')
           AS missing_columns,
       coalesce(array_to_string(list_sort([n FOR n IN names IF n NOT IN expected]), ','), '')
           AS extra_columns,
       [n FOR n IN names IF n IN expected] <> [n FOR n IN expected IF n IN names] AS reordered,
       data_lines, short_lines, long_lines
FROM headers
JOIN lengths USING (feed, file_name)

SELECT feed AS table_name, column_name, count(cell.feed) AS row_count,
       count(cell.feed) - count(text) AS null_count, count(DISTINCT text) AS distinct_count,
       if(column_type = 'string', count(*) FILTER (regexp_full_match(text, ' *')), NULL)
           AS blank_count,
       if(column_type = 'string',
          count(*) FILTER ((text LIKE ' %' OR text LIKE '% ') AND regexp_matches(text, '[^ ]')),
          NULL) AS padded_count,
       if(column_type = 'string', max(length(text))::INTEGER, NULL) AS max_length
FROM feed_columns
LEFT JOIN bronze_cells cell USING (feed, column_name)
GROUP BY feed, column_name, column_type

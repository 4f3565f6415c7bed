SELECT feed, column_name,
       CASE WHEN column_type IS NOT NULL THEN 'type_mismatch'
            WHEN regexp_full_match(column_name, '_c[0-9]+') THEN 'surplus_field'
            ELSE 'new_column' END AS reason,
       count(*) AS value_count, count(DISTINCT text) AS distinct_values,
       count(DISTINCT file_name) AS file_count, min(file_name) AS first_file,
       first(text ORDER BY uses DESC, text) AS commonest_value
FROM (SELECT *, count(*) OVER (PARTITION BY feed, column_name, text) AS uses
      FROM checked_values
      WHERE NOT fits AND feed IN (SELECT feed FROM feed_columns))
GROUP BY feed, column_name, column_type

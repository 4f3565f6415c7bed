-- Every non-empty field, and whether it fills a declared column.
SELECT *,
       CASE column_type WHEN 'string' THEN true WHEN 'int' THEN is_int WHEN 'bigint' THEN is_bigint
                        WHEN 'double' THEN is_double WHEN 'date' THEN is_date ELSE false END AS fits
FROM landed_values
LEFT JOIN feed_columns USING (feed, column_name)

WITH types AS (
    SELECT feed, column_name, file_name, count(*) AS value_count,
           CASE WHEN bool_and(is_int) THEN 'int' WHEN bool_and(is_bigint) THEN 'bigint'
                WHEN bool_and(is_double) THEN 'double' WHEN bool_and(is_date) THEN 'date' END AS fit
    FROM landed_values
    WHERE under_header
    GROUP BY GROUPING SETS ((feed, column_name, file_name), (feed, column_name))
), first_file AS (
    SELECT feed, column_name, position, coalesce(fit, 'string') AS first_type
    FROM header_columns
    LEFT JOIN types USING (feed, column_name, file_name)
    QUALIFY file_name = min(file_name) OVER (PARTITION BY feed)
)
SELECT feed, column_name, position, first_type, coalesce(fit, 'string') AS overall_type,
       coalesce(value_count, 0) AS value_count
FROM (SELECT DISTINCT feed, column_name FROM header_columns)
LEFT JOIN first_file USING (feed, column_name)
LEFT JOIN (SELECT * FROM types WHERE file_name IS NULL) USING (feed, column_name)

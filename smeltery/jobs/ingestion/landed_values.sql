-- Every non-empty field, with its name and the types that it fits.
SELECT feed, file_name, line_no, position, text,
       coalesce(h.column_name, '_c' || position) AS column_name,
       h.column_name IS NOT NULL AS under_header,
       regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS INTEGER) IS NOT NULL AS is_int,
       regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL AS is_bigint,
       regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
           AND coalesce(isfinite(try_cast(text AS DOUBLE)), false) AS is_double,
       regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND coalesce(year(try_cast(text AS DATE)) >= 1, false) AS is_date
FROM (SELECT feed, file_name, line_no, unnest(fields) AS text,
             generate_subscripts(fields, 1) - 1 AS position
      FROM data_lines)
LEFT JOIN header_columns h USING (feed, file_name, position)
WHERE text <> ''

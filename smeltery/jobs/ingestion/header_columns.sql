-- Each file's header names, at their first zero-based position.
SELECT feed, file_name, lower(name) AS column_name, CAST(min(place) - 1 AS INTEGER) AS position
FROM (SELECT feed, file_name, unnest(fields) AS name, generate_subscripts(fields, 1) AS place
      FROM split_lines WHERE is_header)
GROUP BY ALL

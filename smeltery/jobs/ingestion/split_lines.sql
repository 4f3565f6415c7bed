-- Every landed line with its unquoted fields.
SELECT *,
       line_no = min(line_no) OVER (PARTITION BY feed, file_name) AS is_header,
       [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM landing_lines

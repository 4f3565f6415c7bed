-- The non-empty lines after each header.
SELECT * FROM split_lines WHERE NOT is_header AND line_text <> ''

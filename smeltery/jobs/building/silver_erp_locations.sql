SELECT DISTINCT ON (cid) * EXCLUDE (line_no)
FROM cleansed_locations
ORDER BY ingest_datetime DESC, file_name DESC, line_no DESC

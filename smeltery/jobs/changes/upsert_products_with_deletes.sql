SELECT * EXCLUDE (prd_end_dt, line_no)
FROM (SELECT DISTINCT ON (prd_id) *
      FROM cleansed_products
      ORDER BY ingest_datetime DESC, file_name DESC, line_no DESC)
WHERE prd_end_dt IS NULL

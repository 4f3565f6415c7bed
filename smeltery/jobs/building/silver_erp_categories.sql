SELECT DISTINCT ON (id) id, cat AS category, subcat AS sub_category, maintenance AS "Maintenance",
       file_name, ingest_datetime
FROM erp_categories
ORDER BY ingest_datetime DESC, file_name DESC, line_no DESC

WITH cleansed AS (
    SELECT 'erp_customers' AS table_name, * FROM cleansed_profiles
    UNION ALL BY NAME SELECT 'erp_locations' AS table_name, * FROM cleansed_locations
    UNION ALL BY NAME
    SELECT 'erp_categories' AS table_name, id AS cid, cat AS category, subcat AS sub_category,
           maintenance AS "Maintenance", file_name, line_no, ingest_datetime
    FROM erp_categories
), per_load AS (
    SELECT DISTINCT ON (table_name, cid, ingest_datetime, file_name)
           table_name, cid, file_name, ingest_datetime,
           struct_pack(table_name, key_value := cid, gender, birthday, cid_no, country, category,
                       sub_category, "Maintenance") AS image
    FROM cleansed
    ORDER BY line_no DESC
), steps AS (
    SELECT *, lag(image) OVER (
        PARTITION BY table_name, cid ORDER BY ingest_datetime, file_name
    ) AS earlier
    FROM per_load
), updates AS (
    SELECT * FROM steps WHERE earlier IS NOT NULL AND earlier IS DISTINCT FROM image
)
SELECT unnest(image), 'insert' AS change_type, file_name, ingest_datetime
FROM steps WHERE earlier IS NULL
UNION ALL SELECT unnest(earlier), 'update_preimage', file_name, ingest_datetime FROM updates
UNION ALL SELECT unnest(image), 'update_postimage', file_name, ingest_datetime FROM updates

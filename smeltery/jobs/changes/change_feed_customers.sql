WITH per_load AS (
    SELECT DISTINCT ON (cst_id, ingest_datetime, file_name) cst_id, file_name, ingest_datetime,
           struct_pack(cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
                       cst_create_date) AS image
    FROM cleansed_customers
    ORDER BY line_no DESC
), steps AS (
    SELECT *, lag(image) OVER (PARTITION BY cst_id ORDER BY ingest_datetime, file_name) AS earlier
    FROM per_load
), updates AS (
    SELECT * FROM steps WHERE earlier IS NOT NULL AND earlier IS DISTINCT FROM image
)
SELECT unnest(image), 'insert' AS change_type, file_name, ingest_datetime
FROM steps WHERE earlier IS NULL
UNION ALL SELECT unnest(earlier), 'update_preimage', file_name, ingest_datetime FROM updates
UNION ALL SELECT unnest(image), 'update_postimage', file_name, ingest_datetime FROM updates

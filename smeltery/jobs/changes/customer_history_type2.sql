WITH per_time AS (
    SELECT DISTINCT ON (cst_id, ingest_datetime) *,
           (cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date)
               AS image
    FROM cleansed_customers
    ORDER BY file_name DESC, line_no DESC
), openings AS (
    SELECT * FROM per_time
    QUALIFY image IS DISTINCT FROM lag(image) OVER (PARTITION BY cst_id ORDER BY ingest_datetime)
)
SELECT COLUMNS('^cst_'), CAST(row_number() OVER in_order AS INTEGER) AS version_no,
       ingest_datetime AS valid_from, lead(ingest_datetime) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY cst_id ORDER BY ingest_datetime)

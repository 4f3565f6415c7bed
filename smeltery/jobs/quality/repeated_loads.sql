WITH loads AS (
    SELECT table_name, ingest_datetime, file_name, list(DISTINCT line ORDER BY line) AS lines
    FROM bronze_lines
    GROUP BY ALL
)
SELECT table_name, ingest_datetime, file_name, len(lines) AS line_count,
       CAST(row_number() OVER alike - 1 AS INTEGER) AS repeat_no,
       first(ingest_datetime) OVER alike AS first_loaded_at,
       first(file_name) OVER alike AS first_file
FROM loads
WINDOW alike AS (PARTITION BY table_name, lines ORDER BY ingest_datetime, file_name)
QUALIFY repeat_no > 0

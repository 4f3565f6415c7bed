WITH usable_rows AS (
    SELECT *, ingest_datetime >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
              AND ingest_datetime < TIMESTAMPTZ '2025-07-01 00:00:00+00' AS withdrawn
    FROM keyed_rows
    WHERE usable
), former AS (
    SELECT DISTINCT ON (table_name, key_value) *
    FROM usable_rows
    ORDER BY ingest_datetime DESC, file_name DESC, line_no DESC
), repaired AS (
    SELECT DISTINCT ON (table_name, key_value) *
    FROM usable_rows
    WHERE NOT withdrawn
    ORDER BY ingest_datetime DESC, file_name DESC, line_no DESC
)
SELECT former.table_name, former.key_value,
       if(repaired.file_name IS NULL, 'removed', 'restored') AS action,
       former.file_name AS withdrawn_file, repaired.file_name, repaired.ingest_datetime
FROM former
LEFT JOIN repaired
  ON former.table_name = repaired.table_name
 AND former.key_value IS NOT DISTINCT FROM repaired.key_value
WHERE former.withdrawn

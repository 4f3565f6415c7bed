SELECT table_name, ingest_datetime, file_name, count(*) AS bronze_rows,
       count(*) FILTER (NOT usable) AS dropped_rows,
       count(*) FILTER (usable AND turn < turns) AS superseded_rows,
       count(*) FILTER (usable AND turn = turns) AS current_rows,
       count(*) FILTER (usable AND turn = 1) AS new_keys
FROM (SELECT *, count(*) OVER same_key AS turns,
             row_number() OVER (same_key ORDER BY ingest_datetime, file_name, line_no) AS turn
      FROM keyed_rows
      WINDOW same_key AS (PARTITION BY table_name, key_value, usable))
GROUP BY table_name, ingest_datetime, file_name

SELECT table_name, make_timestamp(epoch_us(ingest_datetime))::DATE AS load_date,
       count(*) AS row_count, count(*) FILTER (NOT usable) AS dropped_rows,
       count(*) FILTER (usable AND valid) AS passed_rows,
       row_count - dropped_rows - passed_rows AS warned_rows, max(ingest_datetime) AS last_loaded_at
FROM date_checks
GROUP BY table_name, load_date

WITH loaded AS (
    SELECT table_name, (ingest_datetime AT TIME ZONE 'UTC')::DATE AS load_date, count(*) AS n
    FROM bronze_lines
    GROUP BY ALL
), paused AS (
    SELECT *, load_date - lag(load_date) OVER (PARTITION BY table_name ORDER BY load_date) - 1
              AS pause
    FROM loaded
), calendar AS (
    SELECT table_name,
           unnest(generate_series(
               min(load_date), (SELECT max(load_date) FROM loaded), INTERVAL 1 DAY
           ))::DATE AS load_date
    FROM loaded
    GROUP BY table_name
), history AS (
    SELECT calendar.*, paused.load_date AS earlier_date, n, pause
    FROM calendar
    JOIN paused ON paused.table_name = calendar.table_name AND paused.load_date < calendar.load_date
    QUALIFY row_number() OVER (
        PARTITION BY calendar.table_name, calendar.load_date ORDER BY paused.load_date DESC
    ) <= 28
), usual AS (
    SELECT table_name, load_date, median(n) AS usual_rows, median(pause) AS usual_pause,
           load_date - max(earlier_date) AS days_since
    FROM history
    GROUP BY table_name, load_date HAVING count(*) >= 7
)
SELECT table_name, load_date, coalesce(n, 0) AS row_count, usual_rows,
       CASE WHEN n IS NULL AND days_since > 4 * usual_pause THEN 'silent'
            WHEN n < usual_rows / 4 THEN 'drop'
            WHEN n > usual_rows * 4 THEN 'spike' END AS anomaly
FROM usual
LEFT JOIN loaded USING (table_name, load_date)
WHERE anomaly IS NOT NULL

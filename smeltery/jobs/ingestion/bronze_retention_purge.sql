SELECT CAST(date_trunc('month', loaded) AS DATE) AS load_month,
       count(*) FILTER (in_bronze AND loaded < DATE '2025-04-01') AS purged_rows,
       count(*) FILTER (in_bronze AND loaded >= DATE '2025-04-01') AS bronze_rows,
       count(*) FILTER (NOT in_bronze) AS silver_rows
FROM (SELECT make_timestamp(epoch_us(ingest_datetime)) AS loaded, true AS in_bronze FROM crm_sales
      UNION ALL
      SELECT make_timestamp(epoch_us(ingest_datetime)), false FROM silver_crm_sales)
GROUP BY load_month

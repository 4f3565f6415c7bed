-- Usable product rows, cleansed, before the upsert.
SELECT prd_id, prd_key, prd_nm, coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'R' THEN 'Road Bike' WHEN 'S' THEN 'Savy Bike'
                                       WHEN 'M' THEN 'Mountain Bike' ELSE 'Other' END AS prd_line,
       prd_start_dt, prd_end_dt, prd_key[7:] AS prd_sk,
       replace(prd_key[:5], '-', '_') AS prod_cat_sk, file_name, line_no, ingest_datetime
FROM crm_products
WHERE prd_start_dt IS NOT NULL

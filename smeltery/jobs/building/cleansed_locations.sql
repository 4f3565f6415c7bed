-- ERP location rows, cleansed, before the upsert.
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IN ('US', 'USA') THEN 'United States' WHEN cntry = 'DE' THEN 'Germany'
            ELSE coalesce(cntry, 'Other') END AS country,
       file_name, line_no, ingest_datetime
FROM erp_locations

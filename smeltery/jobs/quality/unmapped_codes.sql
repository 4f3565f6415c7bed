WITH codes AS (
    SELECT 'cst_marital_status' AS column_name, cst_marital_status AS raw_value, ingest_datetime,
           upper(trim(cst_marital_status, ' ')) IN ('M', 'S') AS mapped
    FROM crm_customers
    UNION ALL
    SELECT 'cst_gndr', cst_gndr, ingest_datetime, upper(trim(cst_gndr, ' ')) IN ('M', 'F')
    FROM crm_customers
    UNION ALL
    SELECT 'prd_line', prd_line, ingest_datetime, upper(trim(prd_line, ' ')) IN ('R', 'S', 'M')
    FROM crm_products
    UNION ALL
    SELECT 'cntry', cntry, ingest_datetime, cntry IN ('US', 'USA', 'DE') FROM erp_locations
)
SELECT column_name, raw_value,
       if(column_name = 'cntry', coalesce(raw_value, 'Other'), 'Other') AS silver_value,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
       min(ingest_datetime) AS first_seen, max(ingest_datetime) AS last_seen
FROM codes
GROUP BY column_name, raw_value, mapped
QUALIFY mapped IS NOT TRUE

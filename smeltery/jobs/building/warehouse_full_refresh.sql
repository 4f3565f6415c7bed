WITH counts AS (
    SELECT 'silver_crm_customers' AS dataset, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_crm_customers
    UNION ALL BY NAME
    SELECT 'silver_crm_products' AS dataset, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_crm_products
    UNION ALL BY NAME
    SELECT 'silver_crm_sales' AS dataset, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_crm_sales
    UNION ALL BY NAME
    SELECT 'silver_erp_customers' AS dataset, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_erp_customers
    UNION ALL BY NAME
    SELECT 'silver_erp_locations' AS dataset, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_erp_locations
    UNION ALL BY NAME
    SELECT 'silver_erp_categories' AS dataset, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_erp_categories
    UNION ALL BY NAME
    SELECT 'gold_dim_customers' AS dataset, count(*) AS row_count, count(COLUMNS(*))
    FROM gold_dim_customers
    UNION ALL BY NAME
    SELECT 'gold_dim_products' AS dataset, count(*) AS row_count, count(COLUMNS(*))
    FROM gold_dim_products
    UNION ALL BY NAME
    SELECT 'gold_facts_sales' AS dataset, count(*) AS row_count, count(COLUMNS(*))
    FROM gold_facts_sales
)
SELECT dataset, column_name, row_count, filled_count
FROM counts UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_count))))
UNION ALL
SELECT dataset, 'silver_processed_timestamp', row_count, row_count
FROM counts WHERE starts_with(dataset, 'silver')

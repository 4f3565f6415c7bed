WITH differences AS (
    SELECT *, true AS is_new FROM (
        SELECT COLUMNS('^sls_') FROM silver_crm_sales
        EXCEPT SELECT COLUMNS('^sls_') FROM silver_sales_as_of
    )
    UNION ALL
    SELECT COLUMNS('^sls_'), false FROM silver_sales_as_of WHERE changed_since
)
SELECT * EXCLUDE (is_new),
       CASE WHEN count(*) OVER (PARTITION BY sls_ord_num) = 1 THEN 'insert'
            ELSE if(is_new, 'update_postimage', 'update_preimage') END AS change_type
FROM differences

WITH checked AS (
    SELECT COLUMNS('^sls_'),
           (isfinite(sls_sales) AND isfinite(sls_price) AND sls_quantity IS NOT NULL) IS NOT TRUE
               AS missing_amount,
           sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0 AS not_positive,
           NOT missing_amount AND abs(sls_sales - sls_quantity * sls_price) > 0.005
               AS amount_mismatch,
           sls_order_dt IS NULL OR sls_ship_dt IS NULL OR sls_due_dt IS NULL AS missing_date,
           sls_ship_dt < sls_order_dt AS shipped_before_order,
           sls_due_dt < sls_order_dt AS due_before_order
    FROM silver_crm_sales
)
SELECT * EXCLUDE (broken)
FROM checked UNPIVOT (broken FOR rule IN (missing_amount, not_positive, amount_mismatch,
                                          missing_date, shipped_before_order, due_before_order))
WHERE broken

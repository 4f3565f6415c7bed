WITH judged AS (
    SELECT * EXCLUDE (days),
           CASE WHEN sls_order_dt IS NULL THEN 'missing_date' WHEN days[1] IS NULL THEN 'bad_date'
                WHEN days[1] < DATE '2013-01-01' THEN 'too_early' END AS reason
    FROM dated_sales
)
SELECT *, bool_or(reason IS NULL) OVER (PARTITION BY sls_ord_num) AS order_in_silver
FROM judged
QUALIFY reason IS NOT NULL

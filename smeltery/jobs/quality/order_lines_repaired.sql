WITH judged AS (
    SELECT COLUMNS('^sls_'),
           isfinite(sls_sales) AND sls_sales > 0 AS good_sales,
           isfinite(sls_price) AND sls_price > 0 AS good_price,
           try_cast(sls_sales / sls_price AS INTEGER) AS units,
           CASE WHEN good_price AND sls_quantity != 0
                     AND abs(sls_sales - sls_quantity * sls_price) <= 0.005 THEN 'none'
                WHEN good_price AND sls_quantity > 0 THEN 'sls_sales'
                WHEN good_sales AND sls_quantity > 0 THEN 'sls_price'
                WHEN good_price AND units > 0
                     AND abs(sls_sales - units * sls_price) <= 0.005 THEN 'sls_quantity'
                ELSE 'impossible' END AS repair
    FROM upsert_order_lines
)
SELECT * EXCLUDE (good_sales, good_price, units) REPLACE (
    if(repair = 'sls_sales', sls_quantity * sls_price, sls_sales) AS sls_sales,
    if(repair = 'sls_quantity', units, sls_quantity) AS sls_quantity,
    if(repair = 'sls_price', sls_sales / sls_quantity, sls_price) AS sls_price
)
FROM judged

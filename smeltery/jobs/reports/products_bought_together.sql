WITH items AS (
    SELECT sls_ord_num AS basket, sls_prd_key AS product,
           count(*) OVER (PARTITION BY sls_prd_key) AS orders
    FROM cleansed_sales
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
    GROUP BY sls_ord_num, sls_prd_key
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_both,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.orders * b.orders) AS lift
FROM items a
JOIN items b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING count(*) >= 3

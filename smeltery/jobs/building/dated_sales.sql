-- All raw sales rows, with the `days` that their order, ship and due codes name.
SELECT *,
       [CASE WHEN code BETWEEN 10000000 AND 99999999
             THEN try_cast(format('{}-{}-{}', code // 10000, code // 100 % 100, code % 100) AS DATE)
        END FOR code IN [sls_order_dt, sls_ship_dt, sls_due_dt]] AS days
FROM crm_sales

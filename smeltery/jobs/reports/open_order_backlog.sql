WITH order_days AS (
    SELECT *, sls_order_dt + unnest(range(sls_ship_dt - sls_order_dt + 1))::INTEGER AS snapshot_date
    FROM silver_crm_sales
    WHERE sls_ship_dt >= sls_order_dt
), calendar AS (
    SELECT earliest + unnest(range(latest - earliest + 1))::INTEGER AS snapshot_date
    FROM (SELECT min(snapshot_date) AS earliest, max(snapshot_date) AS latest FROM order_days)
)
SELECT snapshot_date, count(*) FILTER (sls_order_dt = snapshot_date) AS placed_orders,
       count(*) FILTER (sls_ship_dt = snapshot_date) AS shipped_orders,
       count(*) FILTER (sls_ship_dt > snapshot_date) AS open_orders,
       count(*) FILTER (sls_ship_dt > snapshot_date AND sls_due_dt < snapshot_date)
           AS overdue_orders
FROM calendar
LEFT JOIN order_days USING (snapshot_date)
GROUP BY snapshot_date

WITH sold AS (
    SELECT prod_cat_sk AS category_id, date_diff('month', DATE '2013-01-01', sls_order_dt) AS t,
           sum(sls_quantity) AS units
    FROM silver_crm_sales
    JOIN silver_crm_products ON prd_sk = sls_prd_key
    WHERE sls_quantity > 0 AND sls_order_dt BETWEEN DATE '2013-01-01' AND DATE '2025-12-31'
    GROUP BY ALL
), seasons AS (
    SELECT category_id, t % 12 AS season, sum(units) AS units, avg(t) AS mean_t,
           avg(ln(1 + coalesce(units, 0))) AS mean_y, var_pop(t) AS spread,
           covar_pop(t, ln(1 + coalesce(units, 0))) AS covariance
    FROM (SELECT DISTINCT category_id, unnest(range(156)) AS t FROM sold)
    LEFT JOIN sold USING (category_id, t)
    GROUP BY ALL
), fitted AS (
    SELECT *, sum(covariance) OVER category / sum(spread) OVER category AS slope,
           (sum(units) OVER category)::BIGINT AS history_units
    FROM seasons
    WINDOW category AS (PARTITION BY category_id)
)
SELECT category_id, make_date(2026, season + 1, 1) AS forecast_month,
       greatest(exp(mean_y + slope * (156 + season - mean_t)) - 1, 0) AS forecast_units,
       exp(12 * slope) AS yearly_growth, history_units
FROM fitted

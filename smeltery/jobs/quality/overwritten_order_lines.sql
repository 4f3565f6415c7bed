SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
       count(*) FILTER (kept) AS kept_lines, count(*) FILTER (NOT kept) AS lost_lines,
       coalesce(sum(sls_quantity) FILTER (kept), 0)::BIGINT AS kept_quantity,
       coalesce(sum(sls_quantity) FILTER (NOT kept), 0)::BIGINT AS lost_quantity,
       coalesce(sum(sls_sales) FILTER (kept), 0) AS kept_sales,
       coalesce(sum(sls_sales) FILTER (NOT kept), 0) AS lost_sales
FROM (SELECT l.*, s.file_name IS NOT NULL AS kept
      FROM upsert_order_lines l
      LEFT JOIN silver_crm_sales s ON s.sls_ord_num IS NOT DISTINCT FROM l.sls_ord_num
                                  AND s.sls_prd_key IS NOT DISTINCT FROM l.sls_prd_key)
GROUP BY order_month

SELECT prd_sk, prd_start_dt AS valid_from,
       coalesce(lead(prd_start_dt) OVER (PARTITION BY prd_sk ORDER BY prd_start_dt) - 1, prd_end_dt)
           AS valid_to,
       prd_end_dt AS stated_end, valid_to IS DISTINCT FROM prd_end_dt AS repaired,
       prd_id, prd_nm, prd_cost, prod_cat_sk
FROM (SELECT DISTINCT ON (prd_sk, prd_start_dt) *
      FROM cleansed_products
      WHERE prd_sk <> ''
      ORDER BY ingest_datetime DESC, file_name DESC, line_no DESC)

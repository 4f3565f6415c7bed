WITH matches AS (
    SELECT c.*, coalesce((SELECT cid FROM silver_erp_customers WHERE cid = customer_number),
                         (SELECT min(cid) FROM silver_erp_customers WHERE cid_no = customer_number))
                    AS erp_cid
    FROM gold_dim_customers c
)
SELECT m.* REPLACE (
           CASE WHEN m.gender <> 'Other' THEN m.gender
                WHEN upper(trim(e.gender, ' ')) IN ('M', 'MALE') THEN 'Male'
                WHEN upper(trim(e.gender, ' ')) IN ('F', 'FEMALE') THEN 'Female'
                ELSE 'n/a' END AS gender,
           e.birthday AS birth_date)
FROM matches m
LEFT JOIN silver_erp_customers e ON e.cid = m.erp_cid

WITH crm AS (
    SELECT cst_key, count(*) AS customers
    FROM silver_crm_customers WHERE cst_key IS NOT NULL GROUP BY cst_key
), paired AS (
    SELECT 'erp_customers' AS erp_table, cst_key, cid, customers,
           cst_key IN (SELECT cid_no FROM silver_erp_customers)
               OR cid_no IN (SELECT cst_key FROM crm) AS explained
    FROM crm FULL JOIN silver_erp_customers ON cid = cst_key
    UNION ALL
    SELECT 'erp_locations', cst_key, cid, customers, false
    FROM crm FULL JOIN silver_erp_locations ON cid = cst_key
)
SELECT erp_table, coalesce(cst_key, cid) AS key_value,
       if(cid IS NULL, 'crm_only', 'erp_only') AS side, explained IS TRUE AS prefix_explains,
       coalesce(customers, 0) AS crm_customer_count
FROM paired
WHERE (cst_key IS NULL) <> (cid IS NULL)

WITH RECURSIVE links AS (
    SELECT DISTINCT a.cst_id AS one, b.cst_id AS two
    FROM crm_customers a
    JOIN crm_customers b USING (cst_key)
    WHERE trim(cst_key, ' ') <> '' AND a.cst_id <> b.cst_id
), reach (cst_id, reached) AS (
    SELECT DISTINCT cst_id, cst_id FROM crm_customers WHERE cst_id IS NOT NULL
    UNION
    SELECT cst_id, two FROM reach JOIN links ON one = reached
)
SELECT cst_id, min(reached) AS master_id, count(*) AS cluster_size FROM reach GROUP BY cst_id

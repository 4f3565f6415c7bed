SELECT d.*, greatest(c.ingest_datetime, e.ingest_datetime, l.ingest_datetime) AS last_loaded_at
FROM gold_dim_customers d
JOIN silver_crm_customers c ON cst_id = customer_id
LEFT JOIN silver_erp_customers e ON e.cid = customer_number
LEFT JOIN silver_erp_locations l ON l.cid = customer_number

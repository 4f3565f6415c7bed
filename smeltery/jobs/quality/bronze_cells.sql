-- Every cell of the bronze source columns as text. Adding 0 turns -0.0 into 0.0.
SELECT 'crm_customers' AS feed, column_name, text
FROM (SELECT COLUMNS('^cst_')::VARCHAR FROM crm_customers)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'crm_products', column_name, text
FROM (SELECT COLUMNS('^prd_')::VARCHAR FROM crm_products)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'crm_sales', column_name, text
FROM (SELECT COLUMNS('^sls_')::VARCHAR
      FROM (SELECT * REPLACE (sls_sales + 0 AS sls_sales, sls_price + 0 AS sls_price)
            FROM crm_sales))
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'erp_customers', column_name, text
FROM (SELECT cid, bdate::VARCHAR AS bdate, gen FROM erp_customers)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (cid, bdate, gen))
UNION ALL
SELECT 'erp_locations', column_name, text
FROM erp_locations UNPIVOT INCLUDE NULLS (text FOR column_name IN (cid, cntry))
UNION ALL
SELECT 'erp_categories', column_name, text
FROM erp_categories UNPIVOT INCLUDE NULLS (text FOR column_name IN (id, cat, subcat, maintenance))

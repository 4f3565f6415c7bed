SELECT dataset, 'valid_date' AS rule, count(usable) AS total, count(*) FILTER (valid) AS passed,
       count(*) FILTER (NOT valid) AS failed, count(usable) - count(valid) AS null_rows
FROM (VALUES ('crm_customers'), ('crm_products'), ('crm_sales')) AS feeds (dataset)
LEFT JOIN date_checks ON table_name = dataset AND usable
GROUP BY dataset

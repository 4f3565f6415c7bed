-- Usable customer rows, cleansed, before the upsert.
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' '))
           WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'Other' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' '))
           WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Other' END AS cst_gndr,
       cst_create_date, file_name, line_no, ingest_datetime
FROM crm_customers
WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL

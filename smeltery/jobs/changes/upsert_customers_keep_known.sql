SELECT cst_id, arg_max(cst_key, turn) AS cst_key,
       trim(arg_max(cst_firstname, turn), ' ') AS cst_firstname,
       trim(arg_max(cst_lastname, turn), ' ') AS cst_lastname,
       CASE upper(trim(arg_max(cst_marital_status, turn), ' '))
           WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'Other' END AS cst_marital_status,
       CASE upper(trim(arg_max(cst_gndr, turn), ' '))
           WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Other' END AS cst_gndr,
       arg_max(cst_create_date, turn) AS cst_create_date
FROM (SELECT *, row_number() OVER (ORDER BY ingest_datetime, file_name, line_no) AS turn
      FROM crm_customers) sent
WHERE cst_id IS NOT NULL
GROUP BY cst_id
HAVING count(sent.cst_create_date) > 0

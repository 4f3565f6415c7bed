SELECT DISTINCT COLUMNS('^sls_') FROM crm_sales

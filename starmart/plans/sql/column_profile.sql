-- Type, nullability, longest text form and NULL count per raw sales column.
SELECT 1 AS ordinal, 'sls_ord_num' AS column_name, 'string' AS data_type, 'YES' AS is_nullable, CAST(max(length(sls_ord_num)) AS BIGINT) AS max_length, CAST(count(*) - count(sls_ord_num) AS BIGINT) AS null_count FROM crm_sales_details
UNION ALL SELECT 2 AS ordinal, 'sls_prd_key' AS column_name, 'string' AS data_type, 'YES' AS is_nullable, CAST(max(length(sls_prd_key)) AS BIGINT) AS max_length, CAST(count(*) - count(sls_prd_key) AS BIGINT) AS null_count FROM crm_sales_details
UNION ALL SELECT 3 AS ordinal, 'sls_cust_id' AS column_name, 'bigint' AS data_type, 'YES' AS is_nullable, CAST(max(length(CAST(sls_cust_id AS VARCHAR))) AS BIGINT) AS max_length, CAST(count(*) - count(sls_cust_id) AS BIGINT) AS null_count FROM crm_sales_details
UNION ALL SELECT 4 AS ordinal, 'sls_order_dt' AS column_name, 'bigint' AS data_type, 'YES' AS is_nullable, CAST(max(length(CAST(sls_order_dt AS VARCHAR))) AS BIGINT) AS max_length, CAST(count(*) - count(sls_order_dt) AS BIGINT) AS null_count FROM crm_sales_details
UNION ALL SELECT 5 AS ordinal, 'sls_ship_dt' AS column_name, 'bigint' AS data_type, 'YES' AS is_nullable, CAST(max(length(CAST(sls_ship_dt AS VARCHAR))) AS BIGINT) AS max_length, CAST(count(*) - count(sls_ship_dt) AS BIGINT) AS null_count FROM crm_sales_details
UNION ALL SELECT 6 AS ordinal, 'sls_due_dt' AS column_name, 'bigint' AS data_type, 'YES' AS is_nullable, CAST(max(length(CAST(sls_due_dt AS VARCHAR))) AS BIGINT) AS max_length, CAST(count(*) - count(sls_due_dt) AS BIGINT) AS null_count FROM crm_sales_details
UNION ALL SELECT 7 AS ordinal, 'sls_sales' AS column_name, 'bigint' AS data_type, 'YES' AS is_nullable, CAST(max(length(CAST(sls_sales AS VARCHAR))) AS BIGINT) AS max_length, CAST(count(*) - count(sls_sales) AS BIGINT) AS null_count FROM crm_sales_details
UNION ALL SELECT 8 AS ordinal, 'sls_quantity' AS column_name, 'bigint' AS data_type, 'YES' AS is_nullable, CAST(max(length(CAST(sls_quantity AS VARCHAR))) AS BIGINT) AS max_length, CAST(count(*) - count(sls_quantity) AS BIGINT) AS null_count FROM crm_sales_details
UNION ALL SELECT 9 AS ordinal, 'sls_price' AS column_name, 'bigint' AS data_type, 'YES' AS is_nullable, CAST(max(length(CAST(sls_price AS VARCHAR))) AS BIGINT) AS max_length, CAST(count(*) - count(sls_price) AS BIGINT) AS null_count FROM crm_sales_details

-- Rows written per silver table.
SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, count(*) AS rows_written, 'ok' AS status FROM silver_customers
UNION ALL SELECT 'silver' AS layer, 'crm_prd_info' AS table_name, count(*) AS rows_written, 'ok' AS status FROM silver_products
UNION ALL SELECT 'silver' AS layer, 'crm_sales_details' AS table_name, count(*) AS rows_written, 'ok' AS status FROM silver_sales
UNION ALL SELECT 'silver' AS layer, 'erp_cust_az12' AS table_name, count(*) AS rows_written, 'ok' AS status FROM silver_demographics
UNION ALL SELECT 'silver' AS layer, 'erp_loc_a101' AS table_name, count(*) AS rows_written, 'ok' AS status FROM silver_locations
UNION ALL SELECT 'silver' AS layer, 'erp_px_cat_g1v2' AS table_name, count(*) AS rows_written, 'ok' AS status FROM silver_categories

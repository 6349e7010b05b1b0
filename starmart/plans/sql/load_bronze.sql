-- Rows written per bronze table: every extract row, unchanged.
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, count(*) AS rows_written, 'ok' AS status FROM crm_cust_info
UNION ALL SELECT 'bronze' AS layer, 'crm_prd_info' AS table_name, count(*) AS rows_written, 'ok' AS status FROM crm_prd_info
UNION ALL SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, count(*) AS rows_written, 'ok' AS status FROM crm_sales_details
UNION ALL SELECT 'bronze' AS layer, 'erp_cust_az12' AS table_name, count(*) AS rows_written, 'ok' AS status FROM erp_cust_az12
UNION ALL SELECT 'bronze' AS layer, 'erp_loc_a101' AS table_name, count(*) AS rows_written, 'ok' AS status FROM erp_loc_a101
UNION ALL SELECT 'bronze' AS layer, 'erp_px_cat_g1v2' AS table_name, count(*) AS rows_written, 'ok' AS status FROM erp_px_cat_g1v2

-- Rows written per table of the whole load.
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, count(*) AS rows_written, 'ok' AS status FROM crm_cust_info
UNION ALL SELECT 'bronze' AS layer, 'crm_prd_info' AS table_name, count(*) AS rows_written, 'ok' AS status FROM crm_prd_info
UNION ALL SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, count(*) AS rows_written, 'ok' AS status FROM crm_sales_details
UNION ALL SELECT 'bronze' AS layer, 'erp_cust_az12' AS table_name, count(*) AS rows_written, 'ok' AS status FROM erp_cust_az12
UNION ALL SELECT 'bronze' AS layer, 'erp_loc_a101' AS table_name, count(*) AS rows_written, 'ok' AS status FROM erp_loc_a101
UNION ALL SELECT 'bronze' AS layer, 'erp_px_cat_g1v2' AS table_name, count(*) AS rows_written, 'ok' AS status FROM erp_px_cat_g1v2
UNION ALL SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, count(*) AS rows_written, 'ok' AS status FROM silver_customers
UNION ALL SELECT 'silver' AS layer, 'crm_prd_info' AS table_name, count(*) AS rows_written, 'ok' AS status FROM silver_products
UNION ALL SELECT 'silver' AS layer, 'crm_sales_details' AS table_name, count(*) AS rows_written, 'ok' AS status FROM silver_sales
UNION ALL SELECT 'silver' AS layer, 'erp_cust_az12' AS table_name, count(*) AS rows_written, 'ok' AS status FROM silver_demographics
UNION ALL SELECT 'silver' AS layer, 'erp_loc_a101' AS table_name, count(*) AS rows_written, 'ok' AS status FROM silver_locations
UNION ALL SELECT 'silver' AS layer, 'erp_px_cat_g1v2' AS table_name, count(*) AS rows_written, 'ok' AS status FROM silver_categories
UNION ALL SELECT 'gold' AS layer, 'dim_customers' AS table_name, count(*) AS rows_written, 'ok' AS status FROM dim_customers
UNION ALL SELECT 'gold' AS layer, 'dim_products' AS table_name, count(*) AS rows_written, 'ok' AS status FROM dim_products
UNION ALL SELECT 'gold' AS layer, 'fact_sales' AS table_name, count(*) AS rows_written, 'ok' AS status FROM fact_sales
UNION ALL SELECT 'gold' AS layer, 'customer_report' AS table_name, count(*) AS rows_written, 'ok' AS status FROM customer_report
UNION ALL SELECT 'gold' AS layer, 'product_report' AS table_name, count(*) AS rows_written, 'ok' AS status FROM product_report

SELECT DISTINCT 'cst_marital_status' AS column_name, cst_marital_status AS value FROM silver_customers
UNION SELECT DISTINCT 'prd_line', prd_line FROM silver_products
UNION SELECT DISTINCT 'gen', gen FROM silver_demographics
UNION SELECT DISTINCT 'cntry', cntry FROM silver_locations
UNION SELECT DISTINCT 'maintenance', maintenance FROM silver_categories

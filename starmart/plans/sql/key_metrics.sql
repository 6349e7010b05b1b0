SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Average Price', CAST(CASE WHEN count(price) > 0 THEN CAST(sum(price) AS BIGINT) // count(price) END AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Total Orders', count(DISTINCT order_number) FROM fact_sales
UNION ALL SELECT 'Total Products', count(DISTINCT product_name) FROM dim_products
UNION ALL SELECT 'Total Customers', count(customer_key) FROM dim_customers

SELECT 'dim_customers' AS table_name, 'customer_key' AS column_name, CAST(customer_key AS VARCHAR) AS key_value, count(*) AS duplicate_count FROM dim_customers GROUP BY customer_key HAVING count(*) > 1
UNION ALL SELECT 'dim_customers', 'customer_id', CAST(customer_id AS VARCHAR), count(*) FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'dim_products', 'product_key', CAST(product_key AS VARCHAR), count(*) FROM dim_products GROUP BY product_key HAVING count(*) > 1
UNION ALL SELECT 'dim_products', 'product_number', product_number, count(*) FROM dim_products GROUP BY product_number HAVING count(*) > 1

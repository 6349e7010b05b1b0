SELECT CAST(date_trunc('month', order_date) AS DATE) AS period, CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT customer_key) AS total_customers FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1

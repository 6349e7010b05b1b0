SELECT country, CAST(year(order_date) AS INTEGER) AS period, CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS total_orders FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2

SELECT count(DISTINCT customer_key) AS total_customers FROM fact_sales

SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales

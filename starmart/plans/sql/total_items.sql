SELECT CAST(sum(quantity) AS BIGINT) AS total_items FROM fact_sales

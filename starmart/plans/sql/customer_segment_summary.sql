SELECT customer_segment, age_group, count(*) AS customers, CAST(sum(total_sales) AS BIGINT) AS total_sales, CAST(CAST(sum(total_sales) AS BIGINT) // count(*) AS BIGINT) AS avg_sales FROM customer_report GROUP BY customer_segment, age_group

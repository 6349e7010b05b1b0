SELECT CAST(CASE WHEN count(price) > 0 THEN CAST(sum(price) AS BIGINT) // count(price) END AS BIGINT) AS avg_price FROM fact_sales

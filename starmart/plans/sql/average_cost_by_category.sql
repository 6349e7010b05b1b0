SELECT category, CAST(CAST(sum(cost) AS BIGINT) // count(*) AS BIGINT) AS avg_cost FROM dim_products GROUP BY category ORDER BY avg_cost DESC

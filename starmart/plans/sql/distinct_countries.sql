SELECT DISTINCT country FROM dim_customers ORDER BY country NULLS FIRST

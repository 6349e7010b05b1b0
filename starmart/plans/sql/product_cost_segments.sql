SELECT segment, count(*) AS members, CAST(sum(cost) AS BIGINT) AS total FROM (
  SELECT cost, CASE WHEN cost IS NULL THEN 'n/a' WHEN cost < 100 THEN 'Below 100' WHEN cost < 500 THEN '100-500' WHEN cost < 1000 THEN '500-1000' ELSE 'Above 1000' END AS segment FROM dim_products) s
GROUP BY segment ORDER BY members DESC

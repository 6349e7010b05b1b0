SELECT category, product_name, total_revenue, category_rank FROM (
  SELECT p.category, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue,
         CAST(rank() OVER (PARTITION BY p.category ORDER BY sum(f.sales_amount) DESC NULLS LAST) AS BIGINT) AS category_rank
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY p.category, p.product_name) r
WHERE category_rank <= 3

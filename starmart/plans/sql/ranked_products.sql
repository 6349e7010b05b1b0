SELECT product_name, total_revenue, product_rank FROM (
  SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue,
         CAST(rank() OVER (ORDER BY sum(f.sales_amount) DESC NULLS LAST) AS BIGINT) AS product_rank
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY p.product_name) r
WHERE product_rank <= 5

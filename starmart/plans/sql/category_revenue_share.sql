SELECT category, total, overall, CASE WHEN overall != 0 AND total IS NOT NULL THEN 100.0::DOUBLE * CAST(total AS DOUBLE) / CAST(overall AS DOUBLE) END AS share_pct FROM (
  SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total, CAST(sum(sum(f.sales_amount)) OVER () AS BIGINT) AS overall
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY p.category) s ORDER BY total DESC NULLS LAST

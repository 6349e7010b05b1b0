-- extra common table expressions
yearly_cat AS (
  SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS period, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
-- query
SELECT a.category, a.period, a.total_sales, b.total_sales AS previous_sales, a.total_sales - b.total_sales AS sales_change,
  CASE WHEN a.total_sales - b.total_sales > 0 THEN 'Increase' WHEN a.total_sales - b.total_sales < 0 THEN 'Decrease' WHEN a.total_sales - b.total_sales = 0 THEN 'No Change' END AS trend
FROM yearly_cat a LEFT JOIN yearly_cat b ON a.category IS NOT DISTINCT FROM b.category AND b.period = a.period - 1

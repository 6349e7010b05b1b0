SELECT period, total_sales, CAST(sum(total_sales) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_sales FROM (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS period, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) m ORDER BY period

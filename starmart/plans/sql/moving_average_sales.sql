-- extra common table expressions
monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS period, year(order_date) * 12 + month(order_date) AS idx,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
-- query
SELECT m.period, m.total_sales, (SELECT avg(w.total_sales) FROM monthly w WHERE w.idx BETWEEN m.idx - 2 AND m.idx) AS moving_avg_sales
FROM monthly m ORDER BY m.period

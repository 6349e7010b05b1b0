-- extra common table expressions
active AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
cohorts AS (SELECT customer_key, min(month) AS cohort FROM active GROUP BY customer_key),
cohort_sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
-- query
SELECT c.cohort, CAST(12 * (year(a.month) - year(c.cohort)) + (month(a.month) - month(c.cohort)) AS INTEGER) AS months_since,
  count(*) AS active_customers, max(s.cohort_size) AS cohort_size
FROM active a JOIN cohorts c ON a.customer_key = c.customer_key JOIN cohort_sizes s ON s.cohort = c.cohort
GROUP BY 1, 2 ORDER BY 1, 2

SELECT CAST(date_trunc('month', order_date) AS DATE) AS period,
       count(*) AS lines,
       avg(date_diff('day', order_date, shipping_date)) AS avg_days_to_ship,
       avg(date_diff('day', order_date, due_date)) AS avg_days_to_due,
       count(CASE WHEN shipping_date > due_date THEN 1 END) AS late_lines
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY 1
ORDER BY 1

SELECT sls_order_dt AS order_date, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity, count(*) AS line_count
FROM silver_sales
WHERE sls_order_dt IS NOT NULL
GROUP BY sls_order_dt

extract_orders AS (
    SELECT sls_ord_num AS order_number, count(*) AS raw_lines, CAST(sum(sls_sales) AS BIGINT) AS raw_amount
    FROM crm_sales_details GROUP BY 1
),
silver_orders AS (
    SELECT sls_ord_num AS order_number, CAST(sum(sls_sales) AS BIGINT) AS silver_amount FROM silver_sales GROUP BY 1
),
fact_orders AS (
    SELECT order_number, count(*) AS fact_lines, CAST(sum(sales_amount) AS BIGINT) AS fact_amount FROM fact_sales GROUP BY 1
)
-- query
SELECT order_number, raw_lines, fact_lines, raw_amount, silver_amount, fact_amount
FROM extract_orders
JOIN silver_orders USING (order_number)
JOIN fact_orders USING (order_number)
WHERE raw_lines <> fact_lines OR raw_amount IS DISTINCT FROM silver_amount OR silver_amount IS DISTINCT FROM fact_amount

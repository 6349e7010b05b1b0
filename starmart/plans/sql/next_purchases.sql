dated_lines AS (
    SELECT sls_cust_id AS cust, sls_ord_num AS ord, upper(rtrim(sls_prd_key, ' ')) AS item,
           CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
                THEN TRY_CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS day
    FROM crm_sales_details
    WHERE sls_prd_key IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
),
trips AS (
    SELECT cust, ord, min(day) AS day FROM dated_lines GROUP BY cust, ord HAVING min(day) IS NOT NULL
),
chain AS (
    SELECT *, lead(ord) OVER w AS next_ord, lead(day) OVER w AS next_day
    FROM trips WINDOW w AS (PARTITION BY cust ORDER BY day, ord)
),
moves AS (
    SELECT a.item, b.item AS next_item, count(DISTINCT c.cust) AS customers
    FROM chain c
    JOIN dated_lines a ON a.cust = c.cust AND a.ord = c.ord
    JOIN dated_lines b ON b.cust = c.cust AND b.ord = c.next_ord
    WHERE date_diff('day', c.day, c.next_day) <= 90
    GROUP BY a.item, b.item
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY item ORDER BY customers DESC, next_item) AS place FROM moves
)
-- query
SELECT p.item AS product_number, CAST(p.place AS INTEGER) AS next_rank, p.next_item AS next_number, p.customers,
       (SELECT count(DISTINCT l.cust) FROM dated_lines l JOIN trips t ON t.cust = l.cust AND t.ord = l.ord WHERE l.item = p.item) AS buyers
FROM placed p
WHERE p.place <= 5

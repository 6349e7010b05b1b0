baskets AS (
    SELECT DISTINCT sls_ord_num AS basket, upper(rtrim(sls_prd_key, ' ')) AS item
    FROM crm_sales_details
    WHERE sls_prd_key IS NOT NULL
),
items AS (
    SELECT item, count(*) AS baskets FROM baskets GROUP BY item
),
ranked AS (
    SELECT a.item, b.item AS partner, count(*) AS both_items,
           row_number() OVER (PARTITION BY a.item ORDER BY count(*) DESC, b.item) AS place
    FROM baskets a
    JOIN baskets b ON a.basket = b.basket AND a.item <> b.item
    GROUP BY a.item, b.item
)
-- query
SELECT r.item AS product_number,
       CAST(r.place AS INTEGER) AS partner_rank,
       r.partner AS partner_number,
       r.both_items AS orders_together,
       i.baskets AS product_orders,
       CAST(r.both_items AS DOUBLE) * (SELECT count(DISTINCT basket) FROM baskets) / (CAST(i.baskets AS DOUBLE) * p.baskets) AS lift
FROM ranked r
JOIN items i ON i.item = r.item
JOIN items p ON p.item = r.partner
WHERE r.place <= 5

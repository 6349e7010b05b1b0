dated AS (
    SELECT dlv_date, line_id,
           CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
                THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS ordered
    FROM crm_sales_deliveries
),
arrivals AS (
    SELECT line_id, dlv_date, min(ordered) AS ordered
    FROM dated
    WHERE dlv_date = (SELECT min(d.dlv_date) FROM dated d WHERE d.line_id = dated.line_id)
    GROUP BY line_id, dlv_date
),
sent AS (
    SELECT d.dlv_date, (SELECT max(ordered) FROM arrivals WHERE dlv_date < d.dlv_date) AS newest
    FROM (SELECT DISTINCT dlv_date FROM dated) d
)
-- query
SELECT s.dlv_date,
       count(a.line_id) AS lines,
       count(*) FILTER (a.ordered < s.newest) AS late_lines,
       max(s.newest - a.ordered) FILTER (a.ordered < s.newest) AS max_days_late
FROM sent s
LEFT JOIN arrivals a ON a.dlv_date = s.dlv_date
GROUP BY s.dlv_date

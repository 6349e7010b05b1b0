single_events AS (
    SELECT DISTINCT event_id, ts, user_id, event_type FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
),
paused AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS begins
    FROM single_events
),
visits AS (
    SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts, begins DESC ROWS UNBOUNDED PRECEDING) AS visit
    FROM paused
)
-- query
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM visits
GROUP BY user_id, visit

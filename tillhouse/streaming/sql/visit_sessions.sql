WITH gaps AS (
    SELECT *, epoch(event_ts) - epoch(lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts)) AS gap
    FROM timely_events
    WHERE device_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY device_id ORDER BY event_ts) AS session FROM gaps
)
SELECT device_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(DISTINCT order_id) FILTER (is_order) AS orders
FROM numbered
GROUP BY device_id, session

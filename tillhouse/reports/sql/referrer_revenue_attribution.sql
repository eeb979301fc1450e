WITH referred AS (
    SELECT device_id AS device, event_ts AS touched_at,
           translate(regexp_extract(referrer_url, '^https?://([^/?#:]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM timed_events
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
),
touches AS (
    SELECT device, touched_at, min(host) AS host FROM referred
    WHERE host <> '' AND NOT ends_with(host, '.gems.example')
    GROUP BY ALL
)
SELECT date_trunc('month', order_date)::DATE AS month,
       if(epoch(event_ts) - epoch(touched_at) <= 30 * 86400, host, '(direct)') AS source,
       count(DISTINCT order_id) AS orders, sum(line_total_usd) AS revenue_usd
FROM traced_sales
ASOF LEFT JOIN touches ON device_id = device AND event_ts >= touched_at
WHERE price_usd > 0
GROUP BY 1, 2

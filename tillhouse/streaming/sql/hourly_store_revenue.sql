WITH once AS (
    SELECT traced_sales.*
    FROM traced_sales
    JOIN timely_events USING (mongo_id)
    WHERE price_usd > 0
    QUALIFY row_number() OVER (PARTITION BY mongo_id, quantity, line_total_usd) % deliveries = 0
)
SELECT store_id, date_trunc('hour', event_ts) AS hour_start, count(DISTINCT mongo_id) AS checkouts,
       sum(quantity)::BIGINT AS units, sum(line_total_usd) AS revenue_usd
FROM once
GROUP BY 1, 2

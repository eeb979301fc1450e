WITH deliveries AS (SELECT mongo_id, received_at, count(*) AS copies FROM raw_events GROUP BY ALL),
lines AS (
    SELECT order_date, line_total_usd,
           CASE
               WHEN row_number() OVER (PARTITION BY mongo_id, line_total_usd) % copies <> 0 THEN 'redelivered'
               WHEN rank() OVER (PARTITION BY order_id ORDER BY received_at, mongo_id) > 1 THEN 'resubmitted'
               ELSE 'net'
           END AS kind
    FROM priced_lines
    JOIN deliveries USING (mongo_id)
    UNION ALL
    SELECT order_date, line_total_usd, 'booked' FROM sales_fact
)
SELECT date_trunc('month', order_date)::DATE AS month,
       sum(if(kind = 'booked', line_total_usd, 0)) AS booked_usd,
       sum(if(kind = 'net', line_total_usd, 0)) AS net_usd,
       sum(if(kind = 'resubmitted', line_total_usd, 0)) AS resubmitted_usd,
       sum(if(kind = 'redelivered', line_total_usd, 0)) AS redelivered_usd,
       booked_usd - net_usd - resubmitted_usd - redelivered_usd AS repeated_address_usd
FROM lines
GROUP BY 1

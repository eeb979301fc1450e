WITH earlier AS (
    SELECT user_id,
           first(struct_pack(email, device_id, user_agent) ORDER BY event_ts DESC NULLS LAST, mongo_id DESC) AS latest,
           min(order_date) AS first_order_date, count(DISTINCT order_id) AS total_orders
    FROM order_lines
    JOIN event_loads USING (mongo_id)
    WHERE load < 3 AND user_id IS NOT NULL
    GROUP BY 1
),
changed AS (SELECT user_id, latest.*, first_order_date, total_orders FROM earlier EXCEPT FROM customer_dimension)
SELECT order_date, count(*) AS mart_rows, count(*) FILTER (load = 3) AS new_rows,
       count(*) FILTER (load < 3 AND user_id IN (SELECT user_id FROM changed)) AS restated_rows,
       count(*) FILTER (order_date = first_order_date) AS first_order_rows, sum(line_total_usd) AS revenue_usd,
       new_rows + restated_rows > 0 AS rewritten
FROM traced_sales
JOIN event_loads USING (mongo_id)
LEFT JOIN customer_dimension USING (user_id)
LEFT JOIN location_dimension USING (location_key)
GROUP BY 1

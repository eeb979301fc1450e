-- Each customer with the time of their latest line.
WITH folded AS (
    SELECT user_id,
           first(struct_pack(email, device_id, user_agent) ORDER BY event_ts DESC NULLS LAST, mongo_id DESC) AS latest,
           min(order_date) AS first_order_date, count(DISTINCT order_id) AS total_orders,
           max(event_ts) AS last_event_ts
    FROM order_lines
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, latest.*, first_order_date, total_orders, last_event_ts FROM folded

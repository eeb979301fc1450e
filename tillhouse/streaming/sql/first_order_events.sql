SELECT order_id, mongo_id, received_ts AS received_at, event_ts, user_id, store_id,
       ifnull(len(cart_products), 0)::INT AS cart_items,
       count(DISTINCT mongo_id) OVER (PARTITION BY order_id) AS submissions,
       count(*) OVER (PARTITION BY order_id) AS deliveries
FROM timed_events
WHERE is_order
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_ts, mongo_id) = 1

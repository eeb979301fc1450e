SELECT cart.mongo_id, cart.device_id, cart.event_ts AS cart_ts, checkout.order_id,
       (epoch(checkout.event_ts) - epoch(cart.event_ts))::BIGINT AS seconds_to_checkout,
       checkout.mongo_id IS NULL AS abandoned
FROM timely_events AS cart
LEFT JOIN (FROM timely_events WHERE is_order) AS checkout
    ON checkout.device_id = cart.device_id
    AND checkout.event_ts BETWEEN cart.event_ts AND cart.event_ts + INTERVAL 24 HOUR
WHERE cart.collection = 'add_to_cart' AND cart.device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cart.mongo_id ORDER BY checkout.event_ts, checkout.mongo_id) = 1

WITH steps AS (
    SELECT struct_pack(device_id, store_id, order_date) AS visit, collection, event_ts
    FROM timed_events
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
),
views AS (SELECT visit, min(event_ts) AS viewed_at FROM steps WHERE collection = 'view_product' GROUP BY 1),
carts AS (
    SELECT visit, min(event_ts) AS carted_at FROM steps JOIN views USING (visit)
    WHERE collection = 'add_to_cart' AND event_ts >= viewed_at GROUP BY 1
),
starts AS (
    SELECT visit, min(event_ts) AS started_at FROM steps JOIN carts USING (visit)
    WHERE collection = 'checkout_start' AND event_ts >= carted_at GROUP BY 1
),
purchases AS (
    SELECT visit, min(event_ts) AS bought_at FROM steps JOIN starts USING (visit)
    WHERE collection = 'checkout_success' AND event_ts >= started_at GROUP BY 1
)
SELECT visit.store_id AS store_id, date_trunc('month', visit.order_date)::DATE AS month,
       count(*) AS viewed, count(carted_at) AS carted, count(started_at) AS started, count(bought_at) AS bought,
       bought / viewed AS conversion
FROM views
LEFT JOIN carts USING (visit)
LEFT JOIN starts USING (visit)
LEFT JOIN purchases USING (visit)
GROUP BY 1, 2

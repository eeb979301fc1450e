-- Each event that reached the tracker within a day of its own time, with the number of its deliveries.
SELECT mongo_id, order_id, device_id, collection, is_order, event_ts, count(*) AS deliveries
FROM timed_events
WHERE epoch_us(received_ts) - epoch_us(event_ts) <= 86400000000
GROUP BY ALL

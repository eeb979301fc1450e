-- The load in which each event arrives.
SELECT DISTINCT mongo_id, 1 + (received_ts >= '2023-11-01')::INT + (received_ts >= '2023-12-01')::INT AS load
FROM timed_events

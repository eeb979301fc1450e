-- Every delivery of an event, with its customer, time and day.
SELECT *,
       coalesce(user_id_db, device_id) AS user_id,
       make_timestamp(if(time_stamp BETWEEN -62135596800 AND 253402300799, time_stamp, NULL) * 1000000) AS event_ts,
       event_ts::DATE AS order_date,
       make_timestamp(epoch_us(received_at)) AS received_ts,
       collection = 'checkout_success' AND order_id IS NOT NULL AS is_order
FROM raw_events

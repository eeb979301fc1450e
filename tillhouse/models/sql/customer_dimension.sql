-- The model dim_customer.
SELECT * EXCLUDE (last_event_ts) FROM customer_states

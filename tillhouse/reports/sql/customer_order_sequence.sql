WITH placed AS (
    SELECT user_id, order_id, min(order_date) AS order_date FROM order_lines WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER in_time AS order_sequence,
       (order_date - lag(order_date) OVER in_time)::INT AS days_since_previous
FROM placed
WINDOW in_time AS (PARTITION BY user_id ORDER BY order_date NULLS LAST, order_id)

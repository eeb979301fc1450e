WITH states AS (
    SELECT user_id, event_ts, first(struct_pack(email, device_id, user_agent) ORDER BY mongo_id DESC) AS state
    FROM order_lines
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY 1, 2
),
openings AS (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY event_ts))
SELECT user_id, (row_number() OVER in_time)::INT AS version, state.*, event_ts AS valid_from,
       lead(event_ts) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW in_time AS (PARTITION BY user_id ORDER BY event_ts)

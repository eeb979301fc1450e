WITH RECURSIVE traces AS (
    SELECT user_id, 'device' AS kind, device_id AS trace FROM order_lines WHERE user_id <> ''
    UNION
    SELECT user_id, 'email', translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM order_lines
    WHERE user_id <> ''
),
spokes AS (SELECT user_id, min(user_id) OVER (PARTITION BY kind, trace) AS hub FROM traces WHERE trace <> ''),
links AS (SELECT user_id, hub AS partner FROM spokes UNION SELECT hub, user_id FROM spokes),
-- Only an id without a smaller partner can be the smallest of its household.
reach (origin, user_id) AS (
    SELECT user_id, user_id FROM traces ANTI JOIN (FROM links WHERE partner < user_id) USING (user_id)
    UNION
    SELECT origin, partner FROM reach JOIN links USING (user_id)
)
SELECT user_id, min(origin) AS household_id, count(*) OVER (PARTITION BY min(origin)) AS household_size
FROM reach
GROUP BY user_id

WITH sized AS (SELECT count(*) AS line_items, sum(line_total_usd) AS amount FROM wide_sales GROUP BY order_id)
SELECT line_items, count(*) AS orders, sum(amount) AS revenue_usd,
       (floor(200 * revenue_usd)::HUGEINT + orders) // (2 * orders) * 0.01 AS aov
FROM sized
GROUP BY 1
ORDER BY 1

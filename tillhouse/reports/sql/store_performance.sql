SELECT store_country, store_name, count(DISTINCT order_id) AS orders, sum(line_total_usd) AS revenue,
       (floor(200 * revenue)::HUGEINT + orders) // (2 * orders) * 0.01 AS aov,
       count(DISTINCT user_id) AS unique_customers
FROM paid_sales
GROUP BY 1, 2
ORDER BY revenue DESC

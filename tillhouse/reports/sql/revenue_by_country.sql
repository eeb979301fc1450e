SELECT customer_country, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS customers,
       sum(line_total_usd) AS revenue, (floor(200 * revenue)::HUGEINT + orders) // (2 * orders) * 0.01 AS aov,
       round(100 * revenue::DOUBLE / (SELECT sum(line_total_usd) FROM paid_sales), 2)::DECIMAL(38, 2)
           AS revenue_share_pct
FROM paid_sales
GROUP BY 1
ORDER BY revenue DESC, 1
LIMIT 20

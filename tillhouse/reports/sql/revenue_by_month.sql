SELECT order_year, order_month, order_month_name,
       count(DISTINCT order_id) AS orders, sum(line_total_usd) AS revenue, revenue::DOUBLE / orders AS aov
FROM paid_sales
GROUP BY ALL
ORDER BY ALL NULLS FIRST

SELECT order_date,
       count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units, sum(line_total_usd) AS revenue_usd
FROM paid_sales
WHERE year(order_date) = 2023
GROUP BY 1
ORDER BY 1

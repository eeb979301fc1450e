SELECT order_date, customer_country,
       count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units, sum(line_total_usd) AS revenue_usd
FROM paid_sales
WHERE category = 'Rings' AND order_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'
GROUP BY 1, 2

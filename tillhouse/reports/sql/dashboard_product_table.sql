SELECT product_name, category, collection, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units_sold,
       sum(line_total_usd) AS revenue,
       (floor(200 * revenue)::HUGEINT + units_sold) // (2 * units_sold) * 0.01 AS avg_unit_price
FROM paid_sales
WHERE NOT is_unknown_product AND year(order_date) = 2023
GROUP BY 1, 2, 3
ORDER BY revenue DESC, 1, 2, 3
LIMIT 20

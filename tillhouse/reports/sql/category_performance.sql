SELECT category, count(DISTINCT product_id) AS products_in_category, count(DISTINCT order_id) AS orders,
       sum(quantity)::BIGINT AS units_sold, sum(line_total_usd) AS revenue,
       (floor(200 * revenue)::HUGEINT + count(*)) // (2 * count(*)) * 0.01 AS avg_transaction_value
FROM paid_sales
WHERE NOT is_unknown_product
GROUP BY category
ORDER BY revenue DESC

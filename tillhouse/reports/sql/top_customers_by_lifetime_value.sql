SELECT user_id, customer_first_order_date, customer_lifetime_orders,
       count(DISTINCT order_id) AS orders_in_dataset, sum(line_total_usd) AS total_revenue,
       (floor(200 * total_revenue)::HUGEINT + orders_in_dataset) // (2 * orders_in_dataset) * 0.01 AS avg_order_value,
       min(order_date) AS first_order, max(order_date) AS last_order,
       (last_order - first_order)::INT AS customer_lifespan_days
FROM paid_sales
GROUP BY 1, 2, 3
ORDER BY total_revenue DESC, user_id
LIMIT 50

SELECT count(DISTINCT order_id) FILTER (is_unknown_product) AS orders_with_unknown_products,
       sum(line_total_usd) FILTER (is_unknown_product) AS revenue_from_unknown_products,
       (20000 * orders_with_unknown_products::HUGEINT + count(DISTINCT order_id))
           // nullif(2 * count(DISTINCT order_id), 0) * 0.01 AS pct_of_total_orders
FROM wide_sales

SELECT count(DISTINCT order_id) AS total_orders, sum(line_total_usd) AS total_revenue_usd,
       total_revenue_usd::DOUBLE / total_orders AS avg_order_value, sum(quantity)::BIGINT AS total_units_sold
FROM paid_sales

WITH weekly AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, count(DISTINCT order_id) AS orders,
           count(DISTINCT order_id) FILTER (product_key = -1) AS unknown_orders,
           ifnull(sum(line_total_usd) FILTER (product_key = -1), 0) AS unknown_revenue_usd
    FROM sales_fact
    GROUP BY 1
),
debuts AS (
    SELECT date_trunc('week', min(order_date))::DATE AS debut FROM traced_sales WHERE product_key = -1 GROUP BY product_id
)
SELECT *, (SELECT count(*) FROM debuts WHERE debut = week_start) AS new_unknown_products,
       (((20000 * unknown_orders + orders) // (2 * orders)) * 0.01)::DECIMAL(38, 2) AS unknown_pct,
       (unknown_pct - 3.3)::DECIMAL(38, 2) AS drift_points, unknown_pct > 5 AS alert
FROM weekly

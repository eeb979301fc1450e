WITH kinds AS (
    SELECT order_id, date_trunc('month', min(order_date))::DATE AS month,
           CASE WHEN bool_and(is_free_item) THEN 'free_only' WHEN bool_or(is_free_item) THEN 'with_gift'
                ELSE 'paid_only' END AS order_kind
    FROM wide_sales
    GROUP BY order_id
)
SELECT month, order_kind, count(DISTINCT order_id) AS orders,
       sum(if(is_free_item, quantity, 0))::BIGINT AS free_units,
       sum(if(is_free_item, 0, quantity))::BIGINT AS paid_units,
       sum(line_total_usd) AS revenue_usd, revenue_usd::DOUBLE / orders AS aov
FROM wide_sales
JOIN kinds USING (order_id)
GROUP BY 1, 2

WITH chosen AS (FROM paid_sales WHERE year(order_date) = 2023),
panels (panel, label, orders, units, revenue_usd) AS (
    SELECT 'total', 'all', count(DISTINCT order_id), sum(quantity), sum(line_total_usd) FROM chosen
    UNION ALL
    SELECT 'month', strftime(order_date, '%Y-%m'), count(DISTINCT order_id), sum(quantity), sum(line_total_usd)
    FROM chosen GROUP BY 2
    UNION ALL
    SELECT 'country', customer_country, count(DISTINCT order_id), sum(quantity), sum(line_total_usd)
    FROM chosen GROUP BY 2
    UNION ALL
    (SELECT 'product', product_name, count(DISTINCT order_id), sum(quantity), sum(line_total_usd)
     FROM chosen WHERE NOT is_unknown_product GROUP BY 2 ORDER BY 5 DESC, 2 LIMIT 10)
)
SELECT * REPLACE (units::BIGINT AS units), revenue_usd::DOUBLE / orders AS aov FROM panels

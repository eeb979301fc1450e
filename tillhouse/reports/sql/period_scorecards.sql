WITH periods AS (
    SELECT period_year, ifnull(sum(line_total_usd), 0)::DOUBLE AS revenue, count(DISTINCT order_id)::DOUBLE AS orders,
           ifnull(sum(quantity), 0)::DOUBLE AS units, revenue / nullif(orders, 0) AS aov
    FROM (VALUES (2022), (2023)) AS years (period_year)
    LEFT JOIN paid_sales ON year(order_date) = period_year
    GROUP BY 1
)
SELECT metric, max(amount) FILTER (period_year = 2023) AS current_value,
       max(amount) FILTER (period_year = 2022) AS previous_value,
       100 * (current_value - previous_value) / nullif(previous_value, 0) AS change_pct
FROM periods UNPIVOT INCLUDE NULLS (amount FOR metric IN (revenue, orders, units, aov))
GROUP BY 1

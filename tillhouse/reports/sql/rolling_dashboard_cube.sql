WITH period AS (
    SELECT max(received_at)::DATE AS period_end, (period_end - INTERVAL 1 YEAR)::DATE + 1 AS period_start FROM raw_events
),
sales AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month
    FROM paid_sales
    JOIN period ON order_date BETWEEN period_start AND period_end
)
SELECT grouping(month) = 1 AS all_months, grouping(category) = 1 AS all_categories,
       grouping(customer_country) = 1 AS all_countries, month, category, customer_country, period_start, period_end,
       count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units, sum(line_total_usd) AS revenue_usd,
       revenue_usd::DOUBLE / orders AS aov
FROM sales
GROUP BY period_start, period_end, CUBE (month, category, customer_country)

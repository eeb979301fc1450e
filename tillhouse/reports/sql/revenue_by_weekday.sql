SELECT day_of_week, day_name, is_weekend, count(DISTINCT order_date) AS trading_days,
       count(DISTINCT order_id) AS orders, sum(line_total_usd) AS revenue_usd,
       (floor(200 * revenue_usd)::HUGEINT + trading_days) // (2 * trading_days) * 0.01 AS revenue_per_day
FROM paid_sales
WHERE date_key IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY 1

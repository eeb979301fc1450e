WITH sales AS (FROM paid_sales WHERE store_id IS NOT NULL AND order_date IS NOT NULL),
grid AS (
    SELECT store_id, unnest(generate_series(DATE '2022-01-01', DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT store_id FROM sales)
)
SELECT grid.store_id, day,
       ifnull(sum(line_total_usd) FILTER (order_date = day), 0) AS revenue_usd,
       ifnull(sum(line_total_usd) FILTER (order_date > day - 7), 0) AS revenue_7d_usd,
       ifnull(sum(line_total_usd), 0) AS revenue_28d_usd,
       count(DISTINCT user_id) AS customers_28d
FROM grid
LEFT JOIN sales ON sales.store_id = grid.store_id AND order_date BETWEEN day - 27 AND day
GROUP BY 1, 2

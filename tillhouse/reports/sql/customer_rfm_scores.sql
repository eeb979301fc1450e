WITH measures AS (
    SELECT user_id, (DATE '2024-01-01' - max(order_date))::INT AS recency_days,
           count(DISTINCT order_id) AS orders, sum(line_total_usd) AS revenue_usd
    FROM paid_sales
    WHERE user_id IS NOT NULL AND order_date < DATE '2024-01-01'
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue_usd) - 1) // count(*) OVER ())::INT AS monetary_score
FROM measures

WITH cells AS (
    SELECT date_trunc('month', customer_first_order_date)::DATE AS cohort_month,
           date_diff('month', customer_first_order_date, order_date)::INT AS months_since,
           count(DISTINCT user_id) AS active_customers, sum(line_total_usd) AS revenue_usd
    FROM wide_sales
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT cohort_month, cells.months_since, opening.active_customers AS cohort_size, cells.active_customers,
       cells.active_customers / cohort_size AS retention, cells.revenue_usd
FROM cells
JOIN cells AS opening USING (cohort_month)
WHERE opening.months_since = 0

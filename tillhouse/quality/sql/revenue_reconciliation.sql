WITH stages AS (
    SELECT 'cart' AS stage, order_date, rejection FROM read_cart_items
    UNION ALL BY NAME
    SELECT 'staging' AS stage, order_date, line_total_usd, has_rate FROM priced_lines
    UNION ALL BY NAME
    SELECT 'fact' AS stage, order_date, line_total_usd FROM sales_fact
    UNION ALL BY NAME
    SELECT 'mart' AS stage, order_date, line_total_usd FROM wide_sales
)
SELECT date_trunc('month', order_date)::DATE AS month,
       count(*) FILTER (stage = 'cart') AS cart_items, count(rejection) AS rejected_items,
       count(*) FILTER (stage = 'staging') AS staged_lines, count(*) FILTER (stage = 'fact') AS fact_rows,
       count(*) FILTER (stage = 'mart') AS mart_rows, count(*) FILTER (NOT has_rate) AS unrated_lines,
       sum(if(stage = 'staging', line_total_usd, 0)) AS staged_revenue_usd,
       sum(if(stage = 'fact', line_total_usd, 0)) AS fact_revenue_usd,
       sum(if(stage = 'mart', line_total_usd, 0)) AS mart_revenue_usd
FROM stages
GROUP BY 1

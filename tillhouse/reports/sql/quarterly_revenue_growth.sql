WITH quarters AS (SELECT order_year, order_quarter, sum(line_total_usd) AS revenue FROM paid_sales GROUP BY ALL)
SELECT this.*, earlier.revenue AS prev_year_revenue,
       round(100 * (this.revenue - earlier.revenue)::DOUBLE / nullif(earlier.revenue, 0), 2)::DECIMAL(38, 2)
           AS yoy_growth_pct
FROM quarters AS this
ASOF LEFT JOIN quarters AS earlier
    ON this.order_quarter = earlier.order_quarter AND this.order_year > earlier.order_year
ORDER BY ALL NULLS FIRST

WITH unmatched AS (
    SELECT 'date_key' AS column_name, date_key AS missing_value, *
    FROM sales_fact ANTI JOIN calendar_days USING (date_key)
    UNION ALL
    SELECT 'product_key', product_key::VARCHAR, * FROM sales_fact ANTI JOIN product_dimension USING (product_key)
    UNION ALL
    SELECT 'user_id', user_id, * FROM sales_fact ANTI JOIN customer_dimension USING (user_id)
    UNION ALL
    SELECT 'store_id', store_id, * FROM sales_fact ANTI JOIN store_dimension USING (store_id)
    UNION ALL
    SELECT 'location_key', location_key::VARCHAR, * FROM sales_fact ANTI JOIN location_dimension USING (location_key)
    UNION ALL
    SELECT 'currency_code', currency_code, * FROM sales_fact ANTI JOIN rate_dimension USING (currency_code)
)
SELECT column_name, missing_value,
       count(*) AS fact_rows, count(DISTINCT order_id) AS orders, sum(line_total_usd) AS revenue_usd
FROM unmatched
WHERE missing_value IS NOT NULL
GROUP BY 1, 2

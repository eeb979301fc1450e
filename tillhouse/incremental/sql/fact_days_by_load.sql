SELECT order_date, count(*) AS fact_rows, count(DISTINCT order_id) AS orders, sum(line_total_usd) AS revenue_usd,
       min(load) AS first_load, max(load) AS last_load
FROM traced_sales
JOIN event_loads USING (mongo_id)
GROUP BY 1

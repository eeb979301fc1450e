SELECT CASE grouping(customer_country, customer_region, customer_city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'total'
       END AS level,
       customer_country, customer_region, customer_city,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS customers, sum(line_total_usd) AS revenue_usd
FROM paid_sales
GROUP BY ROLLUP (customer_country, customer_region, customer_city)
HAVING count(*) > 0

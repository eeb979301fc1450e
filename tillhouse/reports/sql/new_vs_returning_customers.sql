SELECT if(is_first_order, 'New Customer', 'Returning Customer') AS customer_type,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS customers, sum(line_total_usd) AS revenue,
       (floor(200 * revenue)::HUGEINT + orders) // (2 * orders) * 0.01 AS aov
FROM paid_sales
GROUP BY 1

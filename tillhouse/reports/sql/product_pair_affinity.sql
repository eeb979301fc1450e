WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE price_original > 0),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets, count(DISTINCT order_id) OVER () AS n FROM held
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.baskets AS orders_a, b.baskets AS orders_b, pair_orders / a.n AS support,
       pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
       pair_orders * a.n / (orders_a * orders_b) AS lift
FROM counted AS a
JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b, a.n
HAVING pair_orders >= 3

SELECT item.price AS price_text, count(*) AS cart_items, count(DISTINCT order_id) AS orders,
       count(*) / sum(count(*)) OVER () AS share
FROM read_cart_items
WHERE price_original = 0
GROUP BY 1

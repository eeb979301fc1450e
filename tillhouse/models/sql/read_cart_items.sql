-- Every item in the cart of an order, with what can be read from it.
WITH items AS (
    SELECT *, unnest(cart_products) AS item, generate_subscripts(cart_products, 1)::INT AS item_position
    FROM timed_events
    WHERE is_order
)
SELECT * EXCLUDE (cart_products),
       if(regexp_full_match(item.product_id, ' *[+-]?[0-9]+ *'), try_cast(item.product_id AS BIGINT), NULL)
           AS product_id,
       regexp_extract(item.price, '([.,])[0-9][0-9]?$', 1) AS decimal_mark,
       try_cast(replace(regexp_replace(item.price, '[^0-9' || decimal_mark || ']', '', 'g'), ',', '.') AS DOUBLE)
           AS price_original,
       CASE
           WHEN product_id IS NULL THEN 'product_id'
           WHEN price_original IS NULL THEN 'price'
           WHEN coalesce(item.amount, 0) <= 0 THEN 'quantity'
       END AS rejection
FROM items

SELECT mongo_id, order_id, item_position, item.product_id, item.price, item.amount, rejection AS reason
FROM read_cart_items
WHERE rejection IS NOT NULL

-- The fact rows, followed by the event, device and product that each came from.
SELECT ('0x' || md5(mongo_id || '-' || product_id)[:15])::BIGINT AS sales_order_item_key,
       strftime(order_date, '%Y%m%d') AS date_key, ifnull(product_key, -1) AS product_key,
       user_id, store_id, location_key, order_id, ip_address, order_date, quantity,
       price_original::DECIMAL(20, 2)::DECIMAL(38, 9) AS price_original,
       currency_code, price_usd, line_total_usd, is_paypal, event_ts,
       mongo_id, device_id, product_id
FROM priced_lines
LEFT JOIN product_dimension USING (product_id)
LEFT JOIN address_places USING (ip_address)

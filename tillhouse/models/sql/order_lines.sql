-- The model stg_sales_orders.
SELECT mongo_id, order_id, device_id, user_id, email_address AS email, ip AS ip_address, product_id, store_id,
       price_original, item.amount AS quantity,
       if(currency_label IS NULL, 'USD', currency_code) AS currency_code,
       false AS is_paypal, event_ts, order_date, user_agent, collection AS event_collection,
       if(regexp_matches(current_url, '^https?://'), current_url, NULL) AS current_url,
       if(regexp_matches(referrer_url, '^https?://'), referrer_url, NULL) AS referrer_url
FROM read_cart_items
LEFT JOIN currency_labels ON currency_label = item.currency
WHERE rejection IS NULL

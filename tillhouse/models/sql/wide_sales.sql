-- The model mart_sales.
SELECT sales_order_item_key, order_id, ip_address, event_ts, order_date, calendar_days.date_key,
       year AS order_year, quarter AS order_quarter, month AS order_month, month_name AS order_month_name,
       day AS order_day, day_of_week, day_name, is_weekend,
       product_key, product_id, product_name, sku, collection, product_type, category, gender,
       min_price AS product_min_price, max_price AS product_max_price, price_currency AS product_currency,
       user_id, email, device_id, user_agent,
       first_order_date AS customer_first_order_date, total_orders AS customer_lifetime_orders,
       (order_date = first_order_date) IS TRUE AS is_first_order,
       (order_date - first_order_date)::INT AS days_since_first_order,
       store_id, store_name, store_domain, country AS store_country,
       location_key, country_name AS customer_country, region_name AS customer_region, city_name AS customer_city,
       currency_code, exchange_rate_to_usd, quantity, price_original, price_usd, line_total_usd,
       (((price_usd * 2000000000)::HUGEINT + quantity) // (2 * quantity))::DECIMAL(28, 0) * 0.000000001
           AS unit_price_usd,
       is_paypal, product_key = -1 AS is_unknown_product, (price_original = 0) IS TRUE AS is_free_item
FROM sales_fact
LEFT JOIN calendar_days ON date_day = order_date
LEFT JOIN product_dimension USING (product_key)
LEFT JOIN customer_dimension USING (user_id)
LEFT JOIN store_dimension USING (store_id)
LEFT JOIN location_dimension USING (location_key)
LEFT JOIN rate_dimension USING (currency_code)

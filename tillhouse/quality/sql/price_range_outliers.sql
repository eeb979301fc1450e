SELECT sales_order_item_key, order_id, product_id, paid_sales.currency_code, price_original, price_usd,
       product_min_price * ifnull(rates.exchange_rate_to_usd, 1)::DOUBLE AS catalog_min_usd,
       product_max_price * ifnull(rates.exchange_rate_to_usd, 1)::DOUBLE AS catalog_max_usd,
       CASE WHEN price_usd > 10 * catalog_max_usd THEN 'high' WHEN price_usd < catalog_min_usd / 10 THEN 'low' END
           AS direction
FROM paid_sales
LEFT JOIN currency_rates AS rates ON rates.currency_code = product_currency
WHERE product_min_price > 0 AND product_max_price >= product_min_price AND direction IS NOT NULL

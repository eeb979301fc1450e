SELECT received_ts::DATE AS received_day, count(*) AS cart_items, count(rejection) AS rejected_items,
       count(*) FILTER (rejection IS NULL AND product_key IS NULL) AS unknown_product_lines,
       count(*) FILTER (rejection IS NULL AND exchange_rate_to_usd IS NULL) AS unrated_lines,
       20 * greatest(rejected_items, unknown_product_lines, unrated_lines) > cart_items AS alert
FROM read_cart_items
LEFT JOIN product_dimension USING (product_id)
LEFT JOIN currency_labels AS listed ON currency_label = item.currency
LEFT JOIN currency_rates AS rates ON rates.currency_code = if(currency_label IS NULL, 'USD', listed.currency_code)
GROUP BY 1

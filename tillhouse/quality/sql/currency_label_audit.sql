WITH mapped AS (
    SELECT item.currency AS currency_label, listed.currency_label IS NOT NULL AS is_listed,
           if(is_listed, listed.currency_code, 'USD') AS currency_code, store_id
    FROM read_cart_items
    LEFT JOIN currency_labels AS listed ON listed.currency_label = item.currency
)
SELECT currency_label, is_listed, currency_code, exchange_rate_to_usd IS NOT NULL AS has_rate,
       count(*) AS cart_items, count(DISTINCT store_id) AS stores
FROM mapped
LEFT JOIN currency_rates USING (currency_code)
GROUP BY ALL

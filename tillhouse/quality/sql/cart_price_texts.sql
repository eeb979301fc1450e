SELECT item.price AS price_text,
       CASE WHEN price_original IS NULL THEN 'unreadable' WHEN decimal_mark = ',' THEN 'comma'
            WHEN decimal_mark = '.' THEN 'period' ELSE 'plain' END AS price_format,
       price_original AS parsed_price, count(*) AS cart_items
FROM read_cart_items
GROUP BY ALL

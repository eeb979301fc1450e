-- Each count is named "check type:column".
WITH counts AS (
    UNPIVOT (
        SELECT 'stg_sales_orders' AS model,
               count(*) - count(COLUMNS('^(mongo_id|order_id|user_id|product_id|quantity|price_original'
                                        || '|currency_code|order_date|event_ts)$')) AS "not_null:\0",
               count(*) FILTER (quantity <= 0) AS "expression:quantity",
               count(*) FILTER (price_original < 0) AS "expression:price_original"
        FROM order_lines
    ) ON COLUMNS(':')
    UNION ALL
    UNPIVOT (
        SELECT 'stg_products' AS model,
               count(*) - count(COLUMNS('^(product_id|product_name|.*_price_original|price_currency)$'))
                   AS "not_null:\0",
               count(DISTINCT product_id) FILTER (copies > 1) AS "unique:product_id",
               count(*) FILTER (min_price_original < 0) AS "expression:min_price_original",
               count(*) FILTER (max_price_original < 0) AS "expression:max_price_original",
               count(DISTINCT price_currency) FILTER (price_currency NOT IN ('EUR', 'USD', 'BGN', 'GBP', 'TRY', 'PLN'))
                   AS "accepted_values:price_currency"
        FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS copies FROM clean_catalog)
    ) ON COLUMNS(':')
    UNION ALL
    UNPIVOT (
        SELECT 'stg_ip_locations' AS model,
               count(*) - count(COLUMNS('^(ip_address|location_key|country_name)$')) AS "not_null:\0"
        FROM address_places
    ) ON COLUMNS(':')
)
SELECT model, split_part(name, ':', 2) AS column_name, split_part(name, ':', 1) AS check_type, 'error' AS severity,
       value AS failures, if(value = 0, 'pass', severity) AS status
FROM counts

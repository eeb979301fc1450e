-- Each count is named "check type:column".
WITH counts AS (
    UNPIVOT (
        SELECT 'dim_product' AS model,
               count(*) - count(COLUMNS('^(product_key|product_id|product_name|min_price|max_price)$'))
                   AS "not_null:\0",
               count(DISTINCT product_key) FILTER (key_copies > 1) AS "unique:product_key",
               count(DISTINCT product_id) FILTER (id_copies > 1) AS "unique:product_id",
               count(*) FILTER (min_price < 0) AS "expression:min_price",
               count(*) FILTER (max_price < min_price) AS "expression:max_price"
        FROM (SELECT *, count(*) OVER (PARTITION BY product_key) AS key_copies,
                     count(*) OVER (PARTITION BY product_id) AS id_copies FROM product_dimension)
    ) ON COLUMNS(':')
    UNION ALL
    UNPIVOT (
        SELECT 'dim_customer' AS model, count(*) - count(user_id) AS "not_null:user_id",
               count(DISTINCT user_id) FILTER (copies > 1) AS "unique:user_id"
        FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS copies FROM customer_dimension)
    ) ON COLUMNS(':')
    UNION ALL
    UNPIVOT (
        SELECT 'dim_store' AS model, count(*) - count(COLUMNS('^(store_id|store_name)$')) AS "not_null:\0",
               count(DISTINCT store_id) FILTER (copies > 1) AS "unique:store_id"
        FROM (SELECT *, count(*) OVER (PARTITION BY store_id) AS copies FROM store_dimension)
    ) ON COLUMNS(':')
    UNION ALL
    UNPIVOT (
        SELECT 'dim_location' AS model, count(*) - count(COLUMNS('^(location_key|country_name)$')) AS "not_null:\0",
               count(DISTINCT location_key) FILTER (copies > 1) AS "unique:location_key"
        FROM (SELECT *, count(*) OVER (PARTITION BY location_key) AS copies FROM location_dimension)
    ) ON COLUMNS(':')
    UNION ALL
    UNPIVOT (
        SELECT 'dim_date' AS model,
               count(*) - count(COLUMNS('^(date_key|date_day|year|quarter|month|day_of_week)$')) AS "not_null:\0",
               count(DISTINCT date_key) FILTER (key_copies > 1) AS "unique:date_key",
               count(DISTINCT date_day) FILTER (day_copies > 1) AS "unique:date_day",
               count(*) FILTER (year NOT BETWEEN 2020 AND 2030) AS "expression:year",
               count(*) FILTER (quarter NOT BETWEEN 1 AND 4) AS "expression:quarter",
               count(*) FILTER (month NOT BETWEEN 1 AND 12) AS "expression:month",
               count(*) FILTER (day_of_week NOT BETWEEN 1 AND 7) AS "expression:day_of_week"
        FROM (SELECT *, count(*) OVER (PARTITION BY date_key) AS key_copies,
                     count(*) OVER (PARTITION BY date_day) AS day_copies FROM calendar_days)
    ) ON COLUMNS(':')
    UNION ALL
    UNPIVOT (
        SELECT 'dim_currency_rate' AS model,
               count(*) - count(COLUMNS('^(currency_code|exchange_rate_to_usd)$')) AS "not_null:\0",
               count(DISTINCT currency_code) FILTER (copies > 1) AS "unique:currency_code",
               count(*) FILTER (exchange_rate_to_usd <= 0) AS "expression:exchange_rate_to_usd"
        FROM (SELECT *, count(*) OVER (PARTITION BY currency_code) AS copies FROM rate_dimension)
    ) ON COLUMNS(':')
)
SELECT model, split_part(name, ':', 2) AS column_name, split_part(name, ':', 1) AS check_type, 'error' AS severity,
       value AS failures, if(value = 0, 'pass', severity) AS status
FROM counts

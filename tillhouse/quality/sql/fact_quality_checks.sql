-- Each count is named "check type:column".
WITH counts AS (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (location_key, ip_address, event_ts))) AS "not_null:\0",
               count(*) FILTER (quantity <= 0) AS "expression:quantity",
               count(*) FILTER (price_original < 0) AS "expression:price_original",
               count(*) FILTER (price_usd < 0) AS "expression:price_usd",
               count(*) FILTER (line_total_usd < 0) AS "expression:line_total_usd",
               count(*) FILTER (is_paypal NOT IN (true, false)) AS "expression:is_paypal"
        FROM sales_fact
    ) ON COLUMNS(':')
    UNION ALL
    SELECT 'relationships:' || column_name, ifnull(sum(fact_rows), 0)::BIGINT
    FROM unnest(['date_key', 'product_key', 'user_id', 'store_id', 'location_key', 'currency_code']) AS k (column_name)
    LEFT JOIN fact_broken_references USING (column_name)
    GROUP BY 1
)
SELECT 'fact_sales_order' AS model, split_part(name, ':', 2) AS column_name, split_part(name, ':', 1) AS check_type,
       if(name = 'relationships:product_key', 'warn', 'error') AS severity,
       value AS failures, if(value = 0, 'pass', severity) AS status
FROM counts

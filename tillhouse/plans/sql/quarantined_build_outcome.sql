-- Only the checks that a derived row can fail are spelled out.
WITH lines AS (
    SELECT *, user_id IS NOT NULL AND event_ts IS NOT NULL AND currency_code IS NOT NULL AS kept FROM priced_lines
),
pages AS (SELECT *, min_price >= 0 AND max_price >= 0 AS kept FROM product_dimension),
addresses AS (SELECT *, country_name IS NOT NULL AS kept FROM address_places),
places AS (
    SELECT location_key, count(*) OVER (PARTITION BY location_key) = 1 AS kept
    FROM location_dimension
    WHERE country_name IS NOT NULL
),
rates AS (SELECT currency_code, exchange_rate_to_usd > 0 AS kept FROM rate_dimension),
facts AS (
    SELECT line_total_usd,
           store_id IS NOT NULL AND line_total_usd IS NOT NULL
           AND order_date IN (SELECT date_day FROM calendar_days)
           AND currency_code IN (SELECT currency_code FROM rates WHERE rates.kept)
           AND (location_key IS NULL OR location_key IN (SELECT location_key FROM places WHERE places.kept)) AS kept
    FROM lines
    LEFT JOIN (SELECT ip_address, location_key FROM addresses WHERE addresses.kept) USING (ip_address)
    WHERE lines.kept
),
judged (model, kept, amount) AS (
    SELECT 'fact_sales_order', kept, line_total_usd FROM facts
    UNION ALL SELECT 'mart_sales', kept, line_total_usd FROM facts WHERE kept
    UNION ALL SELECT 'stg_sales_orders', kept, NULL FROM lines
    UNION ALL SELECT 'stg_products', kept, NULL FROM pages
    UNION ALL SELECT 'stg_ip_locations', kept, NULL FROM addresses
    UNION ALL SELECT 'dim_date', true, NULL FROM calendar_days
    UNION ALL SELECT 'dim_product', max_price >= min_price, NULL FROM pages WHERE kept
    UNION ALL SELECT 'dim_customer', true, NULL FROM lines WHERE kept GROUP BY user_id
    UNION ALL SELECT 'dim_store', true, NULL FROM lines WHERE kept AND store_id IS NOT NULL GROUP BY store_id
    UNION ALL SELECT 'dim_location', kept, NULL FROM places
    UNION ALL SELECT 'dim_currency_rate', kept, NULL FROM rates
)
SELECT model, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS quarantined_rows,
       if(layer IN ('facts', 'marts'), ifnull(sum(amount) FILTER (kept), 0), NULL) AS kept_revenue_usd,
       if(layer IN ('facts', 'marts'), ifnull(sum(amount) FILTER (NOT kept), 0), NULL) AS quarantined_revenue_usd
FROM warehouse_measures
LEFT JOIN judged USING (model)
GROUP BY model, layer

-- The pages of real products from the catalog and the recrawls, each with its cleaned values. The catalog's have
-- no crawl_id.
WITH pages AS (
    SELECT * REPLACE (
        if(regexp_full_match(product_id, ' *[+-]?[0-9]+ *'), try_cast(product_id AS BIGINT), NULL) AS product_id
    )
    FROM (FROM raw_products UNION ALL BY NAME FROM product_recrawls)
)
SELECT *,
       struct_pack(
           product_name := ifnull(product_name, 'Unknown Product'), sku := ifnull(sku, 'UNKNOWN'),
           collection, product_type, category, gender,
           min_price := ifnull(min_price, 0), max_price := ifnull(max_price, 0),
           price_currency := if(contains(min_price_format, '$') AND NOT contains(min_price_format, '€'), 'USD', 'EUR')
       ) AS cleaned
FROM pages
WHERE product_id <> -1

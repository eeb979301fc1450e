-- The model dim_product.
WITH members AS (
    SELECT product_id, cleaned.*
    FROM scraped_pages
    WHERE crawl_id IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY min_price IS NULL, ifnull(price, 0) DESC, product_name, sku, collection, product_type, category,
                 gender, price, min_price, max_price, min_price_format
    ) = 1
    UNION ALL
    VALUES (-1, 'Unknown / Discontinued Product', 'UNKNOWN', NULL, NULL, NULL, NULL, 0, 0, 'USD')
)
SELECT ('0x' || md5(product_id::VARCHAR)[:15])::BIGINT AS product_key, * FROM members

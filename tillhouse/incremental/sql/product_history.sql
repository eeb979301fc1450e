WITH states AS (
    SELECT product_id, product_name, category, collection, min_price, max_price, NULL::TIMESTAMP AS valid_from
    FROM product_dimension
    WHERE product_id <> -1
    UNION ALL
    SELECT product_id, cleaned.product_name, category, collection, cleaned.min_price, cleaned.max_price,
           make_timestamp(epoch_us(crawled_at))
    FROM scraped_pages
    WHERE crawled_at IS NOT NULL
    QUALIFY crawl_id = max(crawl_id) OVER (PARTITION BY product_id, crawled_at)
),
openings AS (
    SELECT *, row(product_name, category, collection, min_price, max_price) AS state
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, (row_number() OVER in_time)::INT AS version, product_name, category, collection, min_price,
       max_price, valid_from, lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)

WITH winners AS (
    SELECT ('0x' || md5(product_id::VARCHAR)[:15])::BIGINT AS product_key, product_id, cleaned.*,
           make_timestamp(epoch_us(crawled_at)) AS crawled_at
    FROM scraped_pages
    WHERE crawled_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY crawled_at DESC, crawl_id DESC) = 1
),
merged AS (FROM winners UNION ALL BY NAME FROM product_dimension ANTI JOIN winners USING (product_id)),
different AS (SELECT * EXCLUDE (crawled_at) FROM merged EXCEPT FROM product_dimension)
SELECT *,
       CASE
           WHEN product_id NOT IN (SELECT product_id FROM product_dimension) THEN 'inserted'
           WHEN product_id IN (SELECT product_id FROM different) THEN 'updated'
           ELSE 'unchanged'
       END AS change
FROM merged

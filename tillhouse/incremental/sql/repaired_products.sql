SELECT product_id, repaired, if(repaired, ('0x' || md5(product_id::VARCHAR)[:15])::BIGINT, -1) AS product_key,
       count(*) AS fact_rows, count(DISTINCT order_id) AS orders, sum(line_total_usd) AS revenue_usd
FROM (
    SELECT *, product_id IN (SELECT product_id FROM scraped_pages WHERE crawled_at IS NOT NULL) AS repaired
    FROM traced_sales
    WHERE product_key = -1
)
GROUP BY 1, 2

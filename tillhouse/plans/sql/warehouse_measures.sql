WITH measured (model, layer, row_count, revenue_usd, day_partitions) AS (
    SELECT 'stg_sales_orders', 'staging', count(*), NULL, NULL FROM order_lines
    UNION ALL SELECT 'stg_products', 'staging', count(*), NULL, NULL FROM clean_catalog
    UNION ALL SELECT 'stg_ip_locations', 'staging', count(*), NULL, NULL FROM address_places
    UNION ALL SELECT 'dim_date', 'dimensions', count(*), NULL, NULL FROM calendar_days
    UNION ALL SELECT 'dim_product', 'dimensions', count(*), NULL, NULL FROM product_dimension
    UNION ALL SELECT 'dim_customer', 'dimensions', count(*), NULL, NULL FROM customer_dimension
    UNION ALL SELECT 'dim_store', 'dimensions', count(*), NULL, NULL FROM store_dimension
    UNION ALL SELECT 'dim_location', 'dimensions', count(*), NULL, NULL FROM location_dimension
    UNION ALL SELECT 'dim_currency_rate', 'dimensions', count(*), NULL, NULL FROM rate_dimension
    UNION ALL SELECT 'fact_sales_order', 'facts', count(*), sum(line_total_usd), NULL FROM sales_fact
    UNION ALL SELECT 'mart_sales', 'marts', count(*), sum(line_total_usd), count(DISTINCT [order_date]) FROM wide_sales
)
SELECT model, layer, if(layer = 'staging', 'view', 'table') AS stored_as, row_count, revenue_usd, day_partitions
FROM measured

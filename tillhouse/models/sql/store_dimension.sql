-- The model dim_store.
SELECT DISTINCT store_id, 'Store ' || store_id AS store_name, store_domain, country
FROM order_lines
LEFT JOIN store_directory USING (store_id)
WHERE store_id IS NOT NULL

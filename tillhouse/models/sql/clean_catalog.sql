-- The model stg_products.
SELECT * EXCLUDE (product_key) RENAME (min_price AS min_price_original, max_price AS max_price_original)
FROM product_dimension

-- The model fact_sales_order.
SELECT * EXCLUDE (mongo_id, device_id, product_id) FROM traced_sales

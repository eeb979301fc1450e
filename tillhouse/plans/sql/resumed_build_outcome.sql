SELECT model, if(layer = 'dimensions', 'kept', 'built') AS action, row_count, revenue_usd
FROM warehouse_measures
WHERE stored_as = 'table'

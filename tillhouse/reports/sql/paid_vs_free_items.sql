SELECT item_type, count(order_id) AS line_items, if(is_free_item, 0, sum(line_total_usd)) AS revenue
FROM (VALUES ('Paid Items', false), ('Free Items', true)) AS kinds (item_type, is_free_item)
LEFT JOIN wide_sales USING (is_free_item)
GROUP BY item_type, is_free_item

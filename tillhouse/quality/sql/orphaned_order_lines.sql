SELECT product_id, count(DISTINCT order_id) AS orphaned_orders, count(*) AS orphaned_line_items,
       max(order_date) AS last_order_date
FROM order_lines
ANTI JOIN clean_catalog USING (product_id)
GROUP BY ROLLUP (product_id)

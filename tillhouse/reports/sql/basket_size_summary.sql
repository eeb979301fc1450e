SELECT ifnull(sum(line_items * orders), 0)::BIGINT AS total_line_items,
       ifnull(sum(orders), 0)::BIGINT AS distinct_orders,
       (200 * total_line_items::HUGEINT + distinct_orders) // nullif(2 * distinct_orders, 0) * 0.01
           AS avg_items_per_order,
       max(line_items) AS max_items_in_single_order
FROM basket_size_distribution

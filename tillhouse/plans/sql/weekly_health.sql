SELECT count(*) FILTER (status = 'pass') AS checks_passed, count(*) FILTER (status = 'warn') AS checks_warned,
       count(*) FILTER (status = 'error') AS checks_errored, checks_errored = 0 AS healthy,
       (SELECT count(*) FROM wide_sales) AS mart_rows, (SELECT max(event_ts) FROM wide_sales) AS last_transaction,
       (SELECT orders_with_unknown_products FROM unknown_product_monitor) AS unknown_product_orders,
       (SELECT pct_of_total_orders FROM unknown_product_monitor) AS unknown_product_pct
FROM check_outcomes

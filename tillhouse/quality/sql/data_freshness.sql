SELECT if(grouping(store_id) = 1, 'all', 'store') AS scope, store_id, max(event_ts) AS last_transaction,
       (epoch(max(max(event_ts)) OVER ()) - epoch(last_transaction))::BIGINT AS seconds_behind
FROM wide_sales
GROUP BY ROLLUP (store_id)

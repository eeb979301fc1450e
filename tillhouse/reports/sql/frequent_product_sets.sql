WITH held AS (SELECT DISTINCT order_id, product_id, count(DISTINCT order_id) OVER () AS n FROM order_lines),
singles AS (SELECT order_id, [product_id] AS ids FROM held),
pairs AS (
    SELECT order_id, n, list_append(ids, product_id) AS product_ids FROM singles JOIN held USING (order_id)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= greatest(5, n / 5000)
),
triples AS (
    SELECT order_id, n, list_append(ids, product_id) FROM pairs AS p (order_id, n, ids) JOIN held USING (order_id, n)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= greatest(5, n / 5000)
),
quadruples AS (
    SELECT order_id, n, list_append(ids, product_id) FROM triples AS t (order_id, n, ids) JOIN held USING (order_id, n)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= greatest(5, n / 5000)
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS orders, count(*) / n AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY product_ids, n

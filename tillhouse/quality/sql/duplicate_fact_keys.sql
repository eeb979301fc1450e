WITH repeated AS (
    SELECT mongo_id, product_id, sales_order_item_key, ip_address, count(*) AS fact_rows
    FROM traced_sales
    GROUP BY ALL
    HAVING fact_rows > 1
)
SELECT * EXCLUDE (ip_address),
       (SELECT count(*) FROM raw_events AS e WHERE e.mongo_id = r.mongo_id) AS event_copies,
       (SELECT count(DISTINCT item_position) FROM read_cart_items AS i
        WHERE i.mongo_id = r.mongo_id AND i.product_id = r.product_id AND rejection IS NULL) AS cart_entries,
       (SELECT greatest(count(*), 1) FROM address_places AS a WHERE a.ip_address = r.ip_address) AS address_rows
FROM repeated AS r

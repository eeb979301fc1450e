WITH counts AS (
    UNPIVOT (
        SELECT 'raw_events' AS source_table,
               [count(*), count(COLUMNS(* EXCLUDE cart_products)),
                count_if(COLUMNS(* EXCLUDE cart_products)::TEXT = '')],
               [count(*), count(cart_products), count_if(len(cart_products) = 0)] AS cart_products
        FROM raw_events
    ) ON COLUMNS(* EXCLUDE source_table)
    UNION ALL
    UNPIVOT (
        SELECT 'raw_ip_locations' AS source_table, [count(*), count(COLUMNS(*)), count_if(COLUMNS(*) = '')]
        FROM raw_ip_locations
    ) ON COLUMNS(* EXCLUDE source_table)
    UNION ALL
    UNPIVOT (
        SELECT 'raw_products' AS source_table, [count(*), count(COLUMNS(*)), count_if(COLUMNS(*)::TEXT = '')]
        FROM raw_products
    ) ON COLUMNS(* EXCLUDE source_table)
)
SELECT source_table, name AS column_name, value[1]::BIGINT AS total_rows, (value[1] - value[2])::BIGINT AS null_rows,
       ifnull(value[3], 0)::BIGINT AS empty_rows,
       (20000 * value[2] + total_rows) // nullif(2 * total_rows, 0) * 0.01 AS filled_pct
FROM counts

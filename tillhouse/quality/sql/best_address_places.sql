WITH places AS (SELECT *, count(*) AS listings FROM address_places GROUP BY ALL)
SELECT * EXCLUDE (listings),
       (sum(listings) OVER address)::BIGINT AS source_rows, count(*) OVER address AS distinct_places
FROM places
WINDOW address AS (PARTITION BY ip_address)
QUALIFY row_number() OVER (
    PARTITION BY ip_address
    ORDER BY len([part FOR part IN [country_name, region_name, city_name] IF part NOT IN ('', '-')]) DESC,
             listings DESC, country_name, region_name, city_name
) = 1

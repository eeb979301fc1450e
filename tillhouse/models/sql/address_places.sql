-- The model stg_ip_locations.
WITH spelled AS (
    SELECT *, [ifnull(part, '_dbt_utils_surrogate_key_null_') FOR part IN [country_long, region, city]] AS parts
    FROM raw_ip_locations
    WHERE ip IS NOT NULL
)
SELECT ip AS ip_address, country_long AS country_name, region AS region_name, city AS city_name,
       ('0x' || md5(array_to_string(parts, '-'))[:15])::BIGINT AS location_key
FROM spelled

-- The model dim_location.
SELECT DISTINCT location_key, country_name, region_name, city_name FROM address_places

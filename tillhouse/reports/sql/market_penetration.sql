WITH known AS (
    SELECT country_name, count(DISTINCT ip_address) AS known_addresses,
           count(DISTINCT ip_address) FILTER (ip_address IN (SELECT ip_address FROM paid_sales)) AS buying_addresses
    FROM address_places
    WHERE country_name IS NOT NULL
    GROUP BY 1
),
sold AS (
    SELECT customer_country AS country_name, sum(line_total_usd) AS total,
           sum(line_total_usd) FILTER (store_country <> customer_country) AS abroad
    FROM paid_sales
    GROUP BY 1
)
SELECT known.*, buying_addresses / known_addresses AS penetration,
       ifnull(total, 0) AS revenue_usd, ifnull(abroad, 0) AS foreign_store_revenue_usd
FROM known
LEFT JOIN sold USING (country_name)

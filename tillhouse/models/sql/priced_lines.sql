-- The order lines with their amounts in dollars.
SELECT order_lines.*,
       exchange_rate_to_usd IS NOT NULL AS has_rate,
       price_original::DECIMAL(20, 2) * ifnull(exchange_rate_to_usd, 1)::DECIMAL(18, 9) AS exact_usd,
       round(exact_usd, 9)::DECIMAL(38, 9) AS price_usd,
       round(exact_usd * quantity, 9)::DECIMAL(38, 9) AS line_total_usd
FROM order_lines
LEFT JOIN currency_rates USING (currency_code)

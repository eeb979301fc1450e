-- The model dim_currency_rate.
SELECT currency_code, currency_name, exchange_rate_to_usd, effective_date FROM currency_rates

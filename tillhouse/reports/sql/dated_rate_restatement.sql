WITH rates AS (
    SELECT currency_code AS code, effective_date, arg_max(exchange_rate_to_usd, rate_id)::DECIMAL(18, 9) AS rate
    FROM currency_rate_history
    WHERE exchange_rate_to_usd > 0 AND effective_date IS NOT NULL
    GROUP BY ALL
)
SELECT date_trunc('month', order_date)::DATE AS month, currency_code,
       count(*) AS fact_rows, count(*) - count(rate) AS fallback_rows, sum(line_total_usd) AS booked_usd,
       sum(ifnull(round(price_original::DECIMAL(20, 2) * rate * quantity, 9), line_total_usd)) AS restated_usd,
       restated_usd - booked_usd AS difference_usd
FROM sales_fact
ASOF LEFT JOIN rates ON currency_code = code AND order_date >= effective_date
GROUP BY 1, 2

WITH newest AS (
    SELECT currency_code, first(exchange_rate_to_usd ORDER BY effective_date DESC, rate_id DESC)::DECIMAL(18, 9) AS rate
    FROM currency_rate_history
    WHERE currency_code IS NOT NULL AND exchange_rate_to_usd > 0 AND effective_date IS NOT NULL
    GROUP BY 1
),
repriced AS (
    SELECT model,
           sum(ifnull(round(price_original::DECIMAL(20, 2) * rate * quantity, 9), line_total_usd)) AS revenue_after_usd
    FROM (SELECT 'fact_sales_order' AS model, * FROM sales_fact
          UNION ALL BY NAME
          SELECT 'mart_sales' AS model, * FROM wide_sales)
    LEFT JOIN newest USING (currency_code)
    GROUP BY 1
)
SELECT model, model IN ('dim_currency_rate', 'fact_sales_order', 'mart_sales') AS rebuilt,
       row_count + if(model = 'dim_currency_rate',
                      (SELECT count(*) FROM newest ANTI JOIN currency_rates USING (currency_code)), 0) AS row_count,
       revenue_usd AS revenue_before_usd, revenue_after_usd
FROM warehouse_measures
LEFT JOIN repriced USING (model)
WHERE stored_as = 'table'

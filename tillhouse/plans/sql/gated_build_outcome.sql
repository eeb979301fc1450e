WITH lineage AS (
    SELECT model, unnest(ancestors) AS ancestor
    FROM (VALUES
        ('dim_product', ['stg_products']),
        ('dim_customer', ['stg_sales_orders']),
        ('dim_store', ['stg_sales_orders']),
        ('dim_location', ['stg_ip_locations']),
        ('fact_sales_order',
         ['stg_sales_orders', 'stg_products', 'stg_ip_locations', 'dim_product', 'dim_currency_rate'])
    ) AS needs (model, ancestors)
    UNION ALL
    SELECT 'mart_sales', model FROM warehouse_measures WHERE model <> 'mart_sales'
),
checked AS (
    SELECT model, row_count, count(status) AS checks, count(*) FILTER (status = 'error') AS errors,
           count(*) FILTER (status = 'warn') AS warnings
    FROM warehouse_measures
    LEFT JOIN check_outcomes USING (model)
    GROUP BY 1, 2
),
gated AS (
    SELECT *, model IN (SELECT lineage.model FROM lineage JOIN checked ON ancestor = checked.model WHERE errors > 0)
                  AS is_skipped
    FROM checked
)
SELECT model,
       CASE WHEN is_skipped THEN 'skipped' WHEN errors > 0 THEN 'error' WHEN warnings > 0 THEN 'warn' ELSE 'pass' END
           AS status,
       if(is_skipped, NULL, row_count) AS row_count,
       if(is_skipped, 0, errors + warnings) AS checks_failed, if(is_skipped, checks, 0) AS checks_skipped
FROM gated

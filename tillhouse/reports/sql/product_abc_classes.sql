WITH ranked AS (
    SELECT product_id, sum(line_total_usd) AS revenue_usd, row_number() OVER best_first AS revenue_rank,
           sum(revenue_usd) OVER best_first AS so_far, sum(revenue_usd) OVER () AS total
    FROM paid_sales
    WHERE NOT is_unknown_product
    GROUP BY product_id
    WINDOW best_first AS (ORDER BY sum(line_total_usd) DESC, product_id)
)
SELECT product_id, revenue_usd, revenue_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE
           WHEN 100 * (so_far - revenue_usd) < 80 * total THEN 'A'
           WHEN 100 * (so_far - revenue_usd) < 95 * total THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM ranked

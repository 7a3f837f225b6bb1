-- uses: clean_orders
WITH products AS (
    SELECT product_id, product_category, sum(total_revenue::DECIMAL(38, 6)) AS exact
    FROM clean_orders
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, product_category,
    row_number() OVER best_first AS rank,
    exact::DOUBLE AS revenue,
    (sum(exact) OVER best_first)::DOUBLE AS running_revenue,
    revenue / (sum(exact) OVER ())::DOUBLE * 100 AS share_pct,
    running_revenue / (sum(exact) OVER ())::DOUBLE * 100 AS running_share_pct
FROM products
WINDOW best_first AS (ORDER BY exact DESC, product_id, product_category)

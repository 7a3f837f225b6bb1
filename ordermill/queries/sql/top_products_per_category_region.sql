-- uses: clean_orders
WITH products AS (
    SELECT product_category, customer_region, product_id,
        sum(total_revenue::DECIMAL(38, 6))::DOUBLE AS revenue, sum(quantity_sold)::BIGINT AS units
    FROM clean_orders
    WHERE product_id IS NOT NULL AND customer_region IS NOT NULL
    GROUP BY ALL
)
SELECT product_category, customer_region, product_id,
    (row_number() OVER (pair ORDER BY revenue DESC, product_id))::INT AS rank,
    revenue, units, revenue / (sum(revenue::DECIMAL(38, 6)) OVER pair)::DOUBLE * 100 AS share_pct
FROM products
WINDOW pair AS (PARTITION BY product_category, customer_region)
QUALIFY rank <= 100

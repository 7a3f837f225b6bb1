-- uses: clean_orders
WITH cells AS (
    SELECT product_category, customer_region, sum(total_revenue::DECIMAL(38, 6))::DOUBLE AS sold
    FROM clean_orders
    WHERE customer_region IS NOT NULL
    GROUP BY ALL
)
SELECT product_category, customer_region,
    (dense_rank() OVER (ORDER BY product_category))::INT AS row_index,
    (dense_rank() OVER (ORDER BY customer_region))::INT AS column_index,
    coalesce(sold, 0) AS revenue,
    revenue / 1e6 AS revenue_millions
FROM (
    SELECT DISTINCT product_category,
        unnest((SELECT list(DISTINCT customer_region) FROM cells)) AS customer_region
    FROM cells
)
LEFT JOIN cells USING (product_category, customer_region)

-- uses: transform_processed_orders
WITH cells AS (
    SELECT product_id, year, month,
        sum(total_revenue::DECIMAL(38, 6))::DOUBLE AS revenue, sum(quantity_sold)::BIGINT AS units
    FROM transform_processed_orders
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (sum(revenue::DECIMAL(38, 6)) OVER in_time)::DOUBLE AS running_revenue,
    (revenue / lag(revenue) OVER in_time - 1) * 100 AS growth_pct,
    revenue / (sum(revenue::DECIMAL(38, 6)) OVER (PARTITION BY year, month))::DOUBLE * 100
        AS share_of_month_pct
FROM cells
WINDOW in_time AS (PARTITION BY product_id ORDER BY year, month)

-- uses: clean_orders
WITH baselines AS (
    SELECT product_id, product_category, count(*) AS product_orders,
        sum(price::DECIMAL(38, 6))::DOUBLE / count(*) AS product_avg_price,
        sum(discount_percent::DECIMAL(38, 6))::DOUBLE / count(*) AS product_avg_discount,
        sum(total_revenue::DECIMAL(38, 6))::DOUBLE AS product_revenue
    FROM clean_orders
    GROUP BY ALL
)
SELECT row_no, product_id, product_category, price, discount_percent,
    product_orders, product_avg_price, product_avg_discount,
    price / product_avg_price AS price_ratio,
    total_revenue / product_revenue * 100 AS revenue_share_pct
FROM clean_orders LEFT JOIN baselines USING (product_id, product_category)

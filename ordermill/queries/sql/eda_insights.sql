-- uses: transform_processed_orders, eda_report
SELECT
    round_even(sum(total_revenue::DECIMAL(38, 6))::DOUBLE * 100, 0) / 100 AS total_revenue,
    count(*) AS total_orders,
    (SELECT first(label ORDER BY revenue DESC, label) FROM eda_report WHERE chart = 'category')
        AS top_category,
    (SELECT first(label ORDER BY revenue DESC, label) FROM eda_report WHERE chart = 'region')
        AS top_region,
    (SELECT first(label ORDER BY revenue DESC, label) FROM eda_report WHERE chart = 'payment')
        AS top_payment,
    round_even(sum(rating::DECIMAL(38, 6))::DOUBLE / count(*) * 100, 0) / 100 AS avg_rating,
    round_even(sum(discount_percent::DECIMAL(38, 6))::DOUBLE / count(*) * 10, 0) / 10
        AS avg_discount,
    round_even(avg(has_discount::DOUBLE) * 100 * 10, 0) / 10 AS pct_discounted,
    round_even(sum(total_revenue::DECIMAL(38, 6))::DOUBLE / count(*) * 100, 0) / 100
        AS avg_order_value,
    count(DISTINCT product_id) AS unique_products
FROM transform_processed_orders

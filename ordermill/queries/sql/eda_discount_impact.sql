-- uses: transform_processed_orders
SELECT discount_segment, count(*) AS order_count,
    sum(total_revenue::DECIMAL(38, 6))::DOUBLE / count(*) AS mean_revenue,
    avg(quantity_sold) AS mean_quantity
FROM transform_processed_orders
GROUP BY ALL

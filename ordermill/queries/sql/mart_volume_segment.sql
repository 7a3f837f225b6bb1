-- uses: transform_processed_orders
SELECT volume_segment,
    round_even(sum(total_revenue::DECIMAL(38, 6))::DOUBLE * 100, 0) / 100 AS total_revenue,
    count(order_id) AS nb_orders,
    sum(quantity_sold)::BIGINT AS total_units,
    round_even(sum(discount_percent::DECIMAL(38, 6))::DOUBLE / count(*) * 100, 0) / 100
        AS avg_discount
FROM transform_processed_orders
GROUP BY ALL

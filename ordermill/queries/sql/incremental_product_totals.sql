-- uses: upsert_order_corrections
SELECT product_id, product_category,
    round_even(sum(total_revenue::DECIMAL(38, 6))::DOUBLE * 100, 0) / 100 AS total_revenue,
    sum(quantity_sold)::BIGINT AS total_units,
    count(order_id) AS nb_orders,
    round_even(sum(price::DECIMAL(38, 6))::DOUBLE / count(*) * 100, 0) / 100 AS avg_price,
    round_even(sum(discount_percent::DECIMAL(38, 6))::DOUBLE / count(*) * 100, 0) / 100
        AS avg_discount,
    round_even(sum(rating::DECIMAL(38, 6))::DOUBLE / count(*) * 100, 0) / 100 AS avg_rating,
    round_even(avg(review_count::DOUBLE) * 100, 0) / 100 AS avg_review_count
FROM upsert_order_corrections
WHERE product_id IS NOT NULL
GROUP BY ALL

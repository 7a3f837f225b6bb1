-- uses: transform_processed_orders
SELECT grouping(year, quarter, product_category, customer_region, payment_method)::INT AS rolled_up,
    year, quarter, product_category, customer_region, payment_method,
    sum(total_revenue::DECIMAL(38, 6))::DOUBLE AS total_revenue,
    count(row_no) AS total_orders,
    sum(quantity_sold)::BIGINT AS total_units,
    sum(total_revenue::DECIMAL(38, 6))::DOUBLE / count(*) AS avg_order_value,
    sum(rating::DECIMAL(38, 6))::DOUBLE / count(*) AS avg_rating,
    sum(discount_percent::DECIMAL(38, 6))::DOUBLE / count(*) AS avg_discount,
    avg(has_discount::INT) * 100 AS pct_discounted,
    sum((discount_amount * quantity_sold)::DECIMAL(38, 6))::DOUBLE AS revenue_lost,
    avg(is_high_rating::INT) * 100 AS pct_high_rating
FROM transform_processed_orders
GROUP BY CUBE (year, quarter, product_category, customer_region, payment_method)
HAVING count(*) > 0

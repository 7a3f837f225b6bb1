-- uses: viewed_orders
WITH charted AS (
    SELECT view_id, total_revenue AS revenue, rating,
        unnest([
            'category', 'region', 'payment', 'month', 'quarter',
            'discount_segment', 'rating_segment', 'price_segment'
        ]) AS chart,
        unnest([
            product_category, customer_region, payment_method, printf('%d-%02d', year, month),
            year || ' ' || quarter, discount_segment, rating_segment, price_segment
        ]) AS label
    FROM viewed_orders
    WHERE in_years AND in_quarters
)
SELECT view_id, chart, label, count(*) AS total_orders,
    sum(revenue::DECIMAL(38, 6))::DOUBLE AS total_revenue,
    total_revenue / total_orders AS avg_order_value,
    sum(rating::DECIMAL(38, 6))::DOUBLE / total_orders AS avg_rating
FROM charted
GROUP BY view_id, chart, label

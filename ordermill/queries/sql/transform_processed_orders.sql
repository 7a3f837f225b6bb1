-- uses: kept_orders, segment_edges
SELECT kept_orders.*,
    year(order_date)::INT AS year,
    month(order_date)::INT AS month,
    monthname(order_date) AS month_name,
    'Q' || quarter(order_date) AS quarter,
    weekofyear(order_date)::INT AS week,
    dayname(order_date) AS day_of_week,
    isodow(order_date) >= 6 AS is_weekend,
    round_even(total_revenue / quantity_sold * 100, 0) / 100 AS revenue_per_unit,
    round_even(price * discount_percent / 100 * 100, 0) / 100 AS discount_amount,
    discount_percent > 0 AS has_discount,
    round_even((1 - discount_percent / 100) * 10000, 0) / 10000 AS effective_margin,
    coalesce(
        abs(round_even(price * (1 - discount_percent / 100) * 100, 0) / 100 - discounted_price)
            < 0.05,
        false
    ) AS price_coherent,
    CASE WHEN price <= price_edges[1] THEN 'Very Low' WHEN price <= price_edges[2] THEN 'Low'
        WHEN price <= price_edges[3] THEN 'Medium' WHEN price <= price_edges[4] THEN 'High'
        WHEN price > price_edges[4] THEN 'Very High' END AS price_segment,
    CASE WHEN discount_percent = 0 THEN 'No discount' WHEN discount_percent <= 10 THEN '1-10%'
        WHEN discount_percent <= 20 THEN '11-20%' WHEN discount_percent <= 30 THEN '21-30%'
        ELSE '30%+' END AS discount_segment,
    CASE WHEN rating <= 2 THEN 'Poor (0-2)' WHEN rating <= 3 THEN 'Average (2-3)'
        WHEN rating <= 4 THEN 'Good (3-4)' ELSE 'Excellent (4-5)' END AS rating_segment,
    CASE WHEN quantity_sold = 1 THEN '1 unit' WHEN quantity_sold <= 3 THEN quantity_sold || ' units'
        WHEN quantity_sold <= 5 THEN '4-5 units'
        WHEN quantity_sold <= 100 THEN '6+ units' END AS volume_segment,
    total_revenue >= revenue_edge AS is_top_revenue,
    rating >= 4 AS is_high_rating
FROM kept_orders, segment_edges

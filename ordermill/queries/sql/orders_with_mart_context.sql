-- uses: transform_processed_orders, mart_category, mart_region, mart_payment
-- uses: mart_monthly_trend, mart_category_region
SELECT row_no, order_id, product_category, customer_region, payment_method, year, month,
    orders.total_revenue,
    COLUMNS(mart_category.* EXCLUDE (product_category)) AS "category_\0",
    COLUMNS(mart_region.* EXCLUDE (customer_region)) AS "region_\0",
    COLUMNS(mart_payment.* EXCLUDE (payment_method)) AS "payment_\0",
    COLUMNS(mart_monthly_trend.* EXCLUDE (year, month, month_name, quarter)) AS "monthly_\0",
    COLUMNS(mart_category_region.* EXCLUDE (product_category, customer_region)) AS "pair_\0"
FROM transform_processed_orders AS orders
LEFT JOIN mart_category USING (product_category)
LEFT JOIN mart_region USING (customer_region)
LEFT JOIN mart_payment USING (payment_method)
LEFT JOIN mart_monthly_trend USING (year, month)
LEFT JOIN mart_category_region USING (product_category, customer_region)

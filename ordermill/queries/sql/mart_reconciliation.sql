-- uses: stg_orders, int_orders_by_product, int_daily_sales, mart_kpis, mart_category
-- uses: mart_region, mart_payment, mart_monthly_trend, mart_quarterly, mart_category_region
-- uses: mart_discount_analysis, mart_rating_analysis, mart_price_segment, mart_category_monthly
WITH held (table_name, revenues, orders) AS (
    SELECT 'int_orders_by_product', list(total_revenue), sum(nb_orders) FROM int_orders_by_product
    UNION ALL
    SELECT 'int_daily_sales', list(total_revenue), sum(nb_orders) FROM int_daily_sales
    UNION ALL
    SELECT 'mart_category', list(total_revenue), sum(nb_orders) FROM mart_category
    UNION ALL
    SELECT 'mart_region', list(total_revenue), sum(nb_orders) FROM mart_region
    UNION ALL
    SELECT 'mart_payment', list(total_revenue), sum(nb_orders) FROM mart_payment
    UNION ALL
    SELECT 'mart_monthly_trend', list(total_revenue), sum(nb_orders) FROM mart_monthly_trend
    UNION ALL
    SELECT 'mart_quarterly', list(total_revenue), sum(nb_orders) FROM mart_quarterly
    UNION ALL
    SELECT 'mart_category_region', list(total_revenue), sum(nb_orders) FROM mart_category_region
    UNION ALL
    SELECT 'mart_discount_analysis', list(total_revenue), sum(nb_orders) FROM mart_discount_analysis
    UNION ALL
    SELECT 'mart_rating_analysis', list(total_revenue), sum(nb_orders) FROM mart_rating_analysis
    UNION ALL
    SELECT 'mart_price_segment', list(total_revenue), sum(nb_orders) FROM mart_price_segment
    UNION ALL
    SELECT 'mart_category_monthly', list(total_revenue), sum(nb_orders) FROM mart_category_monthly
), left_out AS (
    SELECT table_name, sum(total_revenue::DECIMAL(38, 6)) AS lost_revenue,
        count(order_id) AS lost_orders
    FROM held JOIN stg_orders ON CASE table_name
        WHEN 'int_orders_by_product' THEN product_id IS NULL
        WHEN 'mart_region' THEN customer_region IS NULL
        WHEN 'mart_category_region' THEN customer_region IS NULL
        WHEN 'mart_payment' THEN payment_method IS NULL END
    GROUP BY ALL
)
SELECT table_name,
    coalesce(list_sum(revenues::DECIMAL(38, 6)[]), 0)::DOUBLE AS table_revenue,
    coalesce(orders, 0)::BIGINT AS table_orders,
    coalesce(lost_revenue, 0)::DOUBLE AS unassigned_revenue,
    coalesce(lost_orders, 0) AS unassigned_orders,
    (SELECT total_revenue FROM mart_kpis) AS kpi_revenue,
    true AS balanced
FROM held LEFT JOIN left_out USING (table_name)

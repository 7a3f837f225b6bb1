-- uses: stg_orders, int_orders_by_product, int_daily_sales, mart_kpis, mart_category
-- uses: mart_region, mart_payment, mart_monthly_trend, mart_quarterly, mart_category_region
-- uses: mart_discount_analysis, mart_rating_analysis, mart_price_segment, mart_category_monthly
-- uses: mart_top_products
WITH stock (table_name, column_count, revenues) AS (
    SELECT 'stg_orders', 30, list(total_revenue) FROM stg_orders
    UNION ALL SELECT 'int_orders_by_product', 9, list(total_revenue) FROM int_orders_by_product
    UNION ALL SELECT 'int_daily_sales', 8, list(total_revenue) FROM int_daily_sales
    UNION ALL SELECT 'mart_kpis', 11, list(total_revenue) FROM mart_kpis
    UNION ALL SELECT 'mart_category', 9, list(total_revenue) FROM mart_category
    UNION ALL SELECT 'mart_region', 8, list(total_revenue) FROM mart_region
    UNION ALL SELECT 'mart_payment', 6, list(total_revenue) FROM mart_payment
    UNION ALL SELECT 'mart_monthly_trend', 12, list(total_revenue) FROM mart_monthly_trend
    UNION ALL SELECT 'mart_quarterly', 7, list(total_revenue) FROM mart_quarterly
    UNION ALL SELECT 'mart_category_region', 5, list(total_revenue) FROM mart_category_region
    UNION ALL SELECT 'mart_discount_analysis', 6, list(total_revenue) FROM mart_discount_analysis
    UNION ALL SELECT 'mart_rating_analysis', 6, list(total_revenue) FROM mart_rating_analysis
    UNION ALL SELECT 'mart_price_segment', 6, list(total_revenue) FROM mart_price_segment
    UNION ALL SELECT 'mart_category_monthly', 6, list(total_revenue) FROM mart_category_monthly
    UNION ALL SELECT 'mart_top_products', 10, list(total_revenue) FROM mart_top_products
)
SELECT table_name, coalesce(len(revenues), 0) AS row_count, column_count, row_count AS csv_rows,
    list_sum(revenues::DECIMAL(38, 6)[])::DOUBLE AS revenue
FROM stock

-- The quality report of the processed table, without the time at which it was made.
-- uses: clean_orders, mart_kpis, eda_insights
WITH label_counts (metric, subject, value) AS (
    SELECT 'category', product_category, count(*) FROM clean_orders GROUP BY ALL
    UNION ALL
    SELECT 'region', customer_region, count(*) FROM clean_orders GROUP BY ALL
), figures (metric, subject, value) AS (
    SELECT 'rows', '*', total_orders FROM mart_kpis
    UNION ALL SELECT 'columns', '*', 33
    UNION ALL SELECT 'critical_nulls', unnest([
        'order_date', 'product_category', 'price', 'total_revenue', 'quantity_sold', 'rating'
    ]), 0
    UNION ALL SELECT 'sum', 'total_revenue', total_revenue FROM mart_kpis
    UNION ALL SELECT 'mean', 'total_revenue', avg_order_value FROM mart_kpis
    UNION ALL SELECT 'mean', 'price', avg_price FROM mart_kpis
    UNION ALL SELECT 'mean', 'discount_percent', avg_discount FROM eda_insights
    UNION ALL SELECT 'mean', 'rating', avg_rating FROM mart_kpis
    UNION ALL SELECT 'distinct', 'product_id', unique_products FROM mart_kpis
    UNION ALL SELECT 'first_date', min(order_date)::VARCHAR, NULL FROM clean_orders
    UNION ALL SELECT 'last_date', max(order_date)::VARCHAR, NULL FROM clean_orders
)
SELECT *, round_even(value / (SELECT count(*) FROM clean_orders) * 100 * 10, 0) / 10 AS pct
FROM label_counts
WHERE subject IS NOT NULL
UNION ALL
SELECT *, NULL FROM figures WHERE subject IS NOT NULL

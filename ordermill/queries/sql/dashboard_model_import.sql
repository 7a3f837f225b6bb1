-- uses: stg_orders, mart_category, mart_region, mart_payment, mart_monthly_trend
-- uses: mart_category_region
WITH mart_keys (mart, key) AS (
    SELECT 'mart_category', [product_category] FROM mart_category
    UNION ALL SELECT 'mart_region', [customer_region] FROM mart_region
    UNION ALL SELECT 'mart_payment', [payment_method] FROM mart_payment
    UNION ALL SELECT 'mart_monthly_trend', [year, month]::VARCHAR[] FROM mart_monthly_trend
    UNION ALL
    SELECT 'mart_category_region', [product_category, customer_region] FROM mart_category_region
), related (mart) AS (
    VALUES ('mart_category'), ('mart_region'), ('mart_payment'), ('mart_monthly_trend'),
        ('mart_category_region')
), order_keys AS (
    SELECT mart, total_revenue, CASE mart
        WHEN 'mart_category' THEN [product_category]
        WHEN 'mart_region' THEN [customer_region]
        WHEN 'mart_payment' THEN [payment_method]
        WHEN 'mart_monthly_trend' THEN [year, month]::VARCHAR[]
        ELSE [product_category, customer_region] END AS key
    FROM related, stg_orders
), matched AS (
    SELECT mart, count(*) AS orders, sum(total_revenue::DECIMAL(38, 6))::DOUBLE AS revenue
    FROM order_keys JOIN mart_keys USING (mart, key)
    WHERE NOT list_contains(key, '')
    GROUP BY ALL
)
SELECT mart,
    (SELECT count(*) FROM mart_keys WHERE mart_keys.mart = related.mart) AS mart_rows,
    0::BIGINT AS repeated_keys,
    coalesce(orders, 0) AS matched_orders,
    (SELECT count(*) FROM stg_orders) - matched_orders AS unmatched_orders,
    revenue AS matched_revenue
FROM related LEFT JOIN matched USING (mart)

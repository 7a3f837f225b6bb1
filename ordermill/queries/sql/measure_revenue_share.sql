-- uses: mart_category
SELECT *, selected_revenue / nullif(all_revenue, 0) * 100 AS share_pct
FROM (
    SELECT view_id,
        (
            SELECT sum(total_revenue::DECIMAL(38, 6))::DOUBLE FROM mart_category
            WHERE coalesce(len(pick_categories), 0) = 0
                OR list_contains(pick_categories, product_category)
        ) AS selected_revenue,
        (SELECT sum(total_revenue::DECIMAL(38, 6))::DOUBLE FROM mart_category) AS all_revenue
    FROM dashboard_views
)

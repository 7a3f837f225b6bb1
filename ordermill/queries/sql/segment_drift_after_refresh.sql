-- uses: transform_processed_orders, merged_segment_edges
SELECT price_segment AS old_segment,
    CASE WHEN price <= price_edges[1] THEN 'Very Low' WHEN price <= price_edges[2] THEN 'Low'
        WHEN price <= price_edges[3] THEN 'Medium' WHEN price <= price_edges[4] THEN 'High'
        WHEN price > price_edges[4] THEN 'Very High' END AS new_segment,
    is_top_revenue AS old_top,
    total_revenue >= revenue_edge AS new_top,
    count(*) AS order_count,
    sum(total_revenue::DECIMAL(38, 6))::DOUBLE AS revenue
FROM transform_processed_orders, merged_segment_edges
GROUP BY ALL

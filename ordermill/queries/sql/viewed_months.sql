-- The revenue of those orders per view and month.
-- uses: viewed_orders
SELECT view_id, year, month, in_years, in_quarters,
    sum(total_revenue::DECIMAL(38, 6))::DOUBLE AS revenue
FROM viewed_orders
GROUP BY ALL

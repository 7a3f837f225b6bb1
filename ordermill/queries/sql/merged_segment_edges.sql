-- The same edges once the feed's new orders are merged in.
-- uses: merge_new_orders
SELECT
    list_transform([1, 2, 3, 4], lambda k: prices[(n - 1) * k // 5 + 1]) AS price_edges,
    revenues[(4 * (n - 1) + 4) // 5 + 1] AS revenue_edge
FROM (
    SELECT count(*) AS n, list_sort(list(price)) AS prices,
        list_sort(list(total_revenue)) AS revenues
    FROM merge_new_orders
)

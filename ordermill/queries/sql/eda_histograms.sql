-- uses: clean_orders
WITH numbers AS (
    SELECT 'rating' AS column_name, 20 AS bins, rating AS x FROM clean_orders
    UNION ALL
    SELECT 'price', 30, price FROM clean_orders
), bounds AS (
    SELECT column_name, bins,
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM numbers
    GROUP BY ALL
), edges AS (
    SELECT column_name, bin::INT AS bin, bin = bins - 1 AS is_last,
        bin * ((hi - lo) / bins) + lo AS lower_edge,
        if(is_last, hi, (bin + 1) * ((hi - lo) / bins) + lo) AS upper_edge
    FROM (SELECT *, unnest(range(bins)) AS bin FROM bounds)
)
SELECT column_name, bin, lower_edge, upper_edge,
    count(*) FILTER (x >= lower_edge AND (x < upper_edge OR is_last)) AS order_count
FROM edges JOIN numbers USING (column_name)
GROUP BY ALL

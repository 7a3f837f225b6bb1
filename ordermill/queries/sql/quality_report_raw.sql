-- uses: history_rows
WITH nulls AS (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (day))) FROM history_rows
    ) ON COLUMNS(*) INTO NAME subject VALUE n
)
SELECT 'nulls' AS metric, subject, n,
    round_even(n / (SELECT count(*) FROM history_rows) * 100 * 100, 0) / 100 AS pct
FROM nulls WHERE n > 0
UNION ALL SELECT 'rows', '*', count(*), NULL FROM history_rows
UNION ALL SELECT 'columns', '*', 15, NULL
UNION ALL SELECT 'duplicates', 'order_id', count(*), NULL FROM history_rows WHERE NOT is_first
UNION ALL SELECT 'negative', 'price', count(*), NULL FROM history_rows WHERE price < 0
UNION ALL SELECT 'negative', 'total_revenue', count(*), NULL
    FROM history_rows WHERE total_revenue < 0
UNION ALL SELECT 'out_of_range', 'rating', count(*), NULL
    FROM history_rows WHERE (rating BETWEEN 0 AND 5) IS NOT TRUE
UNION ALL SELECT 'out_of_range', 'discount_percent', count(*), NULL
    FROM history_rows WHERE (discount_percent BETWEEN 0 AND 100) IS NOT TRUE

-- uses: order_reports
WITH ranked AS (
    SELECT *,
        origin = 'feed' AND extracted_at >= '2024-02-13' AND extracted_at < '2024-02-16' AS is_gone,
        row_number() OVER (
            PARTITION BY order_id ORDER BY origin = 'feed' DESC, extracted_at DESC, row_no DESC
        ) AS place
    FROM order_reports
), remaining AS (
    SELECT * EXCLUDE (origin, row_no, extracted_at, is_gone, place),
        CASE WHEN place = 1 THEN 'unchanged' WHEN origin = 'feed' THEN 'earlier_delivery'
            ELSE 'history' END AS effect
    FROM ranked
    WHERE NOT is_gone
    QUALIFY place = min(place) OVER (PARTITION BY order_id)
)
SELECT * FROM remaining
UNION ALL BY NAME
SELECT order_id, 'removed' AS effect FROM ranked GROUP BY order_id HAVING bool_and(is_gone)

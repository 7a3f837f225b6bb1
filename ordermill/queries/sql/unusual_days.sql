-- uses: clean_orders
WITH sold AS (
    SELECT order_date AS day, count(*) AS orders FROM clean_orders GROUP BY ALL
), openings AS (
    SELECT day AS opening FROM sold
    WHERE NOT EXISTS (
        SELECT 1 FROM sold AS earlier WHERE earlier.day BETWEEN sold.day - 366 AND sold.day - 1
    )
), placed AS (
    SELECT *, orders * 10 >= median(orders) OVER (PARTITION BY opening) AS is_working
    FROM sold ASOF JOIN openings ON day >= opening
), calendar AS (
    SELECT opening, opening + unnest(range(max(day) - opening + 1))::INT AS order_date
    FROM placed GROUP BY opening
), neighbours AS (
    SELECT order_date, coalesce(max(orders) FILTER (day = order_date), 0) AS order_count,
        list(orders ORDER BY day DESC) FILTER (is_working AND day < order_date) AS earlier,
        list(orders ORDER BY day) FILTER (is_working AND day > order_date) AS later
    FROM calendar
    LEFT JOIN placed ON placed.opening = calendar.opening AND isodow(day) = isodow(order_date)
    GROUP BY order_date
), compared AS (
    SELECT order_date, order_count,
        list_median(list_concat(earlier, [0, 0, 0, 0])[1:4]) AS usual_before,
        list_median(list_concat(later, [0, 0, 0, 0])[1:4]) AS usual_after,
        least(usual_before, usual_after) AS low,
        greatest(usual_before, usual_after) AS high
    FROM neighbours
)
SELECT * EXCLUDE (low, high),
    CASE WHEN order_count > 1.5 * high AND order_count > high + 4 * sqrt(high + 1) THEN 'spike'
        WHEN order_count < 0.5 * low AND order_count < low - 4 * sqrt(low)
        THEN if(order_count = 0, 'gap', 'dip') END AS kind
FROM compared
WHERE kind IS NOT NULL

-- uses: clean_orders
WITH grouped AS (
    SELECT isoyear(order_date)::INT AS iso_year, weekofyear(order_date)::INT AS week,
        date_trunc('week', order_date)::DATE AS week_start,
        round_even(sum(total_revenue::DECIMAL(38, 6))::DOUBLE * 100, 0) / 100 AS total_revenue,
        count(order_id) AS nb_orders,
        sum(quantity_sold)::BIGINT AS total_units
    FROM clean_orders
    GROUP BY ALL
)
SELECT *,
    round_even(
        (total_revenue / nullif(lag(total_revenue) OVER in_time, 0) - 1) * 100 * 100, 0
    ) / 100 AS wow_growth_pct
FROM grouped
WINDOW in_time AS (ORDER BY week_start)

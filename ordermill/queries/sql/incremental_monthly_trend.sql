-- uses: merge_new_orders
WITH grouped AS (
    SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
        monthname(order_date) AS month_name, 'Q' || quarter(order_date) AS quarter,
        round_even(sum(total_revenue::DECIMAL(38, 6))::DOUBLE * 100, 0) / 100 AS total_revenue,
        count(order_id) AS nb_orders,
        sum(quantity_sold)::BIGINT AS total_units,
        round_even(sum(price::DECIMAL(38, 6))::DOUBLE / count(*) * 100, 0) / 100 AS avg_price,
        round_even(sum(discount_percent::DECIMAL(38, 6))::DOUBLE / count(*) * 100, 0) / 100
            AS avg_discount,
        round_even(sum(rating::DECIMAL(38, 6))::DOUBLE / count(*) * 100, 0) / 100 AS avg_rating
    FROM merge_new_orders
    GROUP BY ALL
)
SELECT *,
    round_even((sum(total_revenue::DECIMAL(38, 6)) OVER in_time)::DOUBLE * 100, 0) / 100
        AS revenue_cumsum,
    round_even(
        (total_revenue / nullif(lag(total_revenue) OVER in_time, 0) - 1) * 100 * 100, 0
    ) / 100 AS mom_growth_pct
FROM grouped
WINDOW in_time AS (ORDER BY year, month)

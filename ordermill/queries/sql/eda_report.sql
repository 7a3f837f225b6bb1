-- uses: transform_processed_orders
WITH labelled AS (
    SELECT total_revenue, product_category AS category, customer_region AS region,
        payment_method AS payment, printf('%d-%02d', year, month) AS month,
        year || ' ' || quarter AS quarter, rating_segment, price_segment
    FROM transform_processed_orders
), bars AS (
    SELECT chart, label, sum(total_revenue::DECIMAL(38, 6)) AS exact
    FROM (UNPIVOT labelled ON COLUMNS(* EXCLUDE (total_revenue)) INTO NAME chart VALUE label)
    GROUP BY ALL
)
SELECT chart, label,
    (row_number() OVER (PARTITION BY chart ORDER BY
        CASE chart WHEN 'category' THEN -exact WHEN 'payment' THEN -exact
            WHEN 'region' THEN exact END,
        label
    ))::INT AS sort_order,
    exact::DOUBLE AS revenue,
    printf('$%.2fM', round_even(revenue / 1e6 * 100, 0) / 100) AS caption,
    CASE WHEN chart = 'payment' THEN
        round_even(revenue / (sum(exact) OVER (PARTITION BY chart))::DOUBLE * 100 * 10, 0) / 10
    END AS share_pct
FROM bars

-- Every delivered row without NaN, with its parsed day and its verdict.
-- uses: delivered_rows
WITH without_nan AS (
    SELECT * REPLACE (
        if(isnan(price), NULL, price) AS price,
        if(isnan(discount_percent), NULL, discount_percent) AS discount_percent,
        if(isnan(rating), NULL, rating) AS rating,
        if(isnan(discounted_price), NULL, discounted_price) AS discounted_price,
        if(isnan(total_revenue), NULL, total_revenue) AS total_revenue
    )
    FROM delivered_rows
)
SELECT *,
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
        THEN try_cast(order_date AS DATE) END AS day,
    coalesce(
        order_date IS NOT NULL AND product_category IS NOT NULL
        AND price > 0 AND quantity_sold > 0 AND total_revenue > 0
        AND discount_percent BETWEEN 0 AND 100 AND rating BETWEEN 0 AND 5, false
    ) AS is_sound,
    is_sound AND day IS NOT NULL AS is_valid,
    min(row_no) OVER (PARTITION BY origin, order_id) AS first_row_no
FROM without_nan

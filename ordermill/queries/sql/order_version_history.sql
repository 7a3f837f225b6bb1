-- uses: order_reports
WITH contents AS (
    SELECT *, struct_pack(
        order_date, product_id, product_category, price, discount_percent, quantity_sold,
        customer_region, payment_method, rating, review_count, discounted_price, total_revenue
    ) AS content
    FROM order_reports
), changes AS (
    SELECT * FROM contents
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY order_id ORDER BY origin = 'feed', extracted_at, row_no
    )
)
SELECT * EXCLUDE (origin, row_no, extracted_at, content),
    (row_number() OVER in_time)::INT AS version_no,
    extracted_at AS valid_from,
    lead(extracted_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY order_id ORDER BY origin = 'feed', extracted_at, row_no)

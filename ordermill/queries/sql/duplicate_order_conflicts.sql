-- uses: history_rows
SELECT order_id,
    count(*) AS copies,
    count(DISTINCT (
        order_date, product_id, product_category, price, discount_percent, quantity_sold,
        customer_region, payment_method, rating, review_count, discounted_price, total_revenue
    )) AS versions,
    min(row_no) AS first_row_no,
    max(row_no) AS last_row_no,
    count(*) FILTER (is_valid) AS valid_copies,
    valid_copies > 0 AND NOT bool_or(is_first AND is_valid) AS lost
FROM history_rows
GROUP BY order_id
HAVING copies > 1

-- Each line's 13 values, with the column and the type that each is meant to have.
-- uses: line_fields
SELECT line_fields.*, position, column_name, declared_type, fields[position] AS text,
    regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number
FROM line_fields, (VALUES
    (1, 'order_id', 'bigint'), (2, 'order_date', 'string'), (3, 'product_id', 'bigint'),
    (4, 'product_category', 'string'), (5, 'price', 'double'), (6, 'discount_percent', 'double'),
    (7, 'quantity_sold', 'bigint'), (8, 'customer_region', 'string'),
    (9, 'payment_method', 'string'), (10, 'rating', 'double'), (11, 'review_count', 'bigint'),
    (12, 'discounted_price', 'double'), (13, 'total_revenue', 'double')
) AS layout (position, column_name, declared_type)

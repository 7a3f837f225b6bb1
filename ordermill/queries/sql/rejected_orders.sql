-- uses: history_rows
WITH blamed AS (
    SELECT *, CASE
        WHEN NOT is_first THEN ['duplicate', 'order_id']
        WHEN order_date IS NULL THEN ['missing_value', 'order_date']
        WHEN product_category IS NULL THEN ['missing_value', 'product_category']
        WHEN price IS NULL THEN ['missing_value', 'price']
        WHEN total_revenue IS NULL THEN ['missing_value', 'total_revenue']
        WHEN quantity_sold IS NULL THEN ['missing_value', 'quantity_sold']
        WHEN price <= 0 THEN ['not_positive', 'price']
        WHEN total_revenue <= 0 THEN ['not_positive', 'total_revenue']
        WHEN quantity_sold <= 0 THEN ['not_positive', 'quantity_sold']
        WHEN (discount_percent BETWEEN 0 AND 100) IS NOT TRUE
            THEN ['out_of_range', 'discount_percent']
        WHEN (rating BETWEEN 0 AND 5) IS NOT TRUE THEN ['out_of_range', 'rating']
        ELSE ['bad_date', 'order_date'] END AS blame
    FROM history_rows
    WHERE NOT (is_first AND is_valid)
)
SELECT row_no, order_id, source_file, blame[1] AS reason, blame[2] AS column_name,
    CASE WHEN NOT is_first THEN first_row_no END AS first_row_no
FROM blamed

-- The valid rows, repeated orders included, with a real date and stripped labels.
-- uses: checked_rows
SELECT * EXCLUDE (day, is_sound, is_valid, padding) REPLACE (
    day AS order_date,
    regexp_replace(product_category, padding, '', 'g') AS product_category,
    regexp_replace(customer_region, padding, '', 'g') AS customer_region,
    regexp_replace(payment_method, padding, '', 'g') AS payment_method
)
FROM (
    SELECT *, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$' AS padding FROM checked_rows
)
WHERE is_valid

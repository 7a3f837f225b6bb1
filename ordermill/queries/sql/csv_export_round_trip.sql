-- uses: clean_orders
SELECT * REPLACE (
    nullif(product_category, '') AS product_category,
    nullif(customer_region, '') AS customer_region,
    nullif(payment_method, '') AS payment_method
)
FROM clean_orders

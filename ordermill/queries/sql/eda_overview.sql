-- uses: clean_orders
SELECT count(*) AS row_count, min(order_date) AS first_date, max(order_date) AS last_date,
    coalesce(list_sort(list_distinct(list(product_category))), []) AS categories,
    coalesce(list_sort(list_distinct(list(customer_region))), []) AS regions,
    count(*) - count(order_id) AS null_order_ids,
    count(*) - count(product_id) AS null_product_ids,
    count(*) - count(customer_region) AS null_regions,
    count(*) - count(payment_method) AS null_payments,
    count(*) - count(review_count) AS null_review_counts,
    count(*) - count(discounted_price) AS null_discounted_prices,
    count(*) FILTER (quantity_sold > 100) AS null_volume_segments
FROM clean_orders

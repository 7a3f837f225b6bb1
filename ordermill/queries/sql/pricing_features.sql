-- uses: transform_processed_orders
SELECT row_no, order_id,
    revenue_per_unit, discount_amount, has_discount, effective_margin, price_coherent
FROM transform_processed_orders

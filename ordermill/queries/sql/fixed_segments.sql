-- uses: transform_processed_orders
SELECT row_no, order_id, discount_segment, rating_segment, volume_segment, is_high_rating
FROM transform_processed_orders

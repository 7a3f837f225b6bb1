-- uses: transform_processed_orders
SELECT row_no, order_id, price, total_revenue, price_segment, is_top_revenue
FROM transform_processed_orders

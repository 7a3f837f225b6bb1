-- uses: transform_processed_orders
SELECT row_no, order_id, order_date, year, month, month_name, quarter, week, day_of_week, is_weekend
FROM transform_processed_orders

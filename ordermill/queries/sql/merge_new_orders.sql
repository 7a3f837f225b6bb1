-- uses: valid_rows
SELECT * EXCLUDE (extracted_at, source_file, first_row_no)
FROM valid_rows
WHERE row_no = first_row_no AND (origin = 'history' OR NOT EXISTS (
    SELECT 1 FROM raw_orders WHERE raw_orders.order_id IS NOT DISTINCT FROM valid_rows.order_id
))

-- uses: kept_orders
SELECT * EXCLUDE (extracted_at, source_file) FROM kept_orders

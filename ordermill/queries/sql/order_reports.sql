-- What is known of each order: its clean row of the history, and its usable rows of the feed.
-- uses: valid_rows
SELECT * EXCLUDE (source_file, first_row_no)
FROM valid_rows
WHERE if(origin = 'history', row_no = first_row_no, order_id IS NOT NULL)

-- The checked rows of the history alone.
-- uses: checked_rows
SELECT * EXCLUDE (origin), row_no = first_row_no AS is_first
FROM checked_rows WHERE origin = 'history'

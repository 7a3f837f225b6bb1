-- The clean orders of the history, with their lineage.
-- uses: valid_rows
SELECT * EXCLUDE (origin, first_row_no)
FROM valid_rows
WHERE origin = 'history' AND row_no = first_row_no

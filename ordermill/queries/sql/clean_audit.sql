-- uses: history_rows
SELECT count(*) AS rows_in,
    count(*) FILTER (NOT is_first) AS duplicates_removed,
    count(*) FILTER (is_first AND NOT is_valid) AS invalid_removed,
    count(*) FILTER (is_first AND is_valid) AS rows_kept,
    rows_in - rows_kept AS rows_removed
FROM history_rows

-- uses: history_rows
SELECT source_file,
    count(*) AS rows_landed,
    count(*) FILTER (NOT is_first) AS duplicates,
    count(*) FILTER (is_first AND NOT is_valid) AS invalid,
    count(*) FILTER (is_first AND is_valid) AS kept,
    count(order_date) - count(day) AS malformed_dates,
    count(*) FILTER (is_first AND is_sound AND day IS NULL) AS blocking_dates,
    min(day) FILTER (is_first AND is_valid) AS first_date,
    max(day) FILTER (is_first AND is_valid) AS last_date,
    sum(if(is_first AND is_valid, total_revenue, NULL)::DECIMAL(38, 6))::DOUBLE AS kept_revenue
FROM history_rows
GROUP BY source_file

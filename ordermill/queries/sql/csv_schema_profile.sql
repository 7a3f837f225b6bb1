-- uses: line_values
WITH counted AS (
    SELECT file_name, column_name, declared_type,
        count(*) - count(text) AS null_values,
        count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '[+-]?\d+'))
            AS integer_values,
        count(*) FILTER (is_number) - integer_values AS decimal_values,
        count(*) FILTER (NOT is_number) AS text_values
    FROM line_values
    WHERE line_text <> header AND NOT is_unclosed AND len(fields) <= 13
    GROUP BY file_name, column_name, declared_type
)
SELECT * EXCLUDE (declared_type),
    CASE WHEN text_values > 0 THEN 'string' WHEN decimal_values > 0 THEN 'double'
        WHEN integer_values > 0 THEN 'bigint' ELSE 'string' END AS inferred_type,
    inferred_type = declared_type AS as_declared
FROM counted

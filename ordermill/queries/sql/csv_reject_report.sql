-- uses: line_values
WITH lines AS (
    SELECT file_name, line_no, line_text, is_unclosed, len(fields) AS field_count,
        arg_min(column_name, position) FILTER (text IS NOT NULL AND CASE declared_type
            WHEN 'double' THEN is_number AND isfinite(try_cast(text AS DOUBLE))
            WHEN 'bigint'
                THEN is_number AND try_cast(text AS BIGINT) = try_cast(text AS DECIMAL(38, 19))
            ELSE true END IS NOT TRUE
        ) AS unreadable
    FROM line_values
    GROUP BY ALL
)
SELECT file_name, line_no,
    CASE WHEN is_unclosed THEN 'unclosed_quote' WHEN field_count > 13 THEN 'too_many_fields'
        WHEN unreadable IS NOT NULL THEN 'bad_number' END AS reason,
    CASE WHEN reason = 'bad_number' THEN unreadable END AS column_name,
    line_text
FROM lines
WHERE reason IS NOT NULL

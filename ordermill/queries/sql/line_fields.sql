-- Each CSV line with its number in its file and its unquoted fields; missing values are null.
WITH scanned AS (
    SELECT file_name, line_text,
        row_number() OVER in_file AS line_no,
        first(line_text) OVER in_file AS header,
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1) AS pieces
    FROM order_file_lines
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id)
), unquoted AS (
    SELECT *,
        regexp_full_match(pieces[-1], '"(?:[^"]|"")*') AS is_unclosed,
        list_transform(pieces, lambda piece: if(
            starts_with(piece, '"'),
            replace(regexp_replace(piece, '^"((?:[^"]|"")*)"', '\1'), '""', '"'),
            piece
        )) AS texts
    FROM scanned
)
SELECT file_name, line_no, line_text, header, is_unclosed,
    list_transform(texts, lambda text: CASE WHEN text NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN text END) AS fields
FROM unquoted
WHERE line_no > 1 AND line_text <> ''

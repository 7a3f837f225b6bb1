-- uses: history_rows
WITH declared AS (
    SELECT (row_number() OVER ())::INT AS position, column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE raw_orders)
), counted AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM history_rows)
    ON COLUMNS(*) INTO NAME column_name VALUE filled
)
SELECT declared.*, (SELECT count(*) FROM history_rows) AS row_count, filled
FROM declared JOIN counted USING (column_name)

-- uses: valid_rows
SELECT * EXCLUDE (origin, row_no, extracted_at, source_file, first_row_no),
    CASE WHEN origin = 'history' THEN 'kept'
        WHEN bool_or(origin = 'history') OVER (PARTITION BY order_id) THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM valid_rows
WHERE if(origin = 'history', row_no = first_row_no, order_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY origin = 'feed' DESC, extracted_at DESC, row_no DESC
) = 1

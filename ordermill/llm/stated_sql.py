"""Reference implementations in plain DuckDB SQL, used by tests to compute expected results."""

BENCHMARK_OVERLAPS = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT DISTINCT id AS item_id, width,
        array_to_string(words[start : start + width - 1], ' ') AS phrase
    FROM (SELECT *, least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0),
        unnest(range(1, len(words) - width + 2)) AS starts (start)
), placed AS (
    SELECT id, unnest(words) AS word, unnest(range(len(words))) AS start
    FROM split WHERE NOT is_item
), runs AS (
    SELECT id, start, width, array_to_string(following[1:width], ' ') AS phrase
    FROM (
        SELECT id, start, list(word) OVER (
            PARTITION BY id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS following
        FROM placed
    ), (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT id, item_id, unnest(range(start, start + width)) AS place
        FROM runs JOIN windows USING (width, phrase)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

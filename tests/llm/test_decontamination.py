"""Test the FM-index and benchmark overlap detection against brute-force search."""

import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import queries, stated_sql
from ordermill.llm.decontamination import (
    redact_overlaps,
    drop_contaminated,
    find_overlaps,
)
from ordermill.llm.fm_index import FmIndex, build_suffix_array
from tests.builders import make_df, values
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

SYMBOLS = st.lists(st.sampled_from([1, 2, 2, 5]), max_size=150)


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        make_df(spark, {"item_id": "bigint", "text": "string"}, rows)
    )


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(text, items, ngram_size):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        length = min(len(item_words), ngram_size)
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(str(item_id))
    return len(words), len(matched_positions), *sorted(matched_ids - {"None"})


@settings(deadline=None)
@given(SYMBOLS)
def test_suffix_array_is_in_lexicographic_order(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None)
@given(
    SYMBOLS,
    st.lists(st.sampled_from([1, 2, 2, 2, 5, 3, 9, -1]), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(symbols, pattern):
    index = FmIndex(np.array(symbols, int), sample_every=5)
    [row], [count] = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 60}])
def test_overlaps_match_brute_force_search(spark, sizes):
    rng = random.Random(0)

    def random_text(count):
        return "".join(rng.choice("aBcDé9") + rng.choice(" ,_\n") for _ in range(count))

    items = [
        (i, random_text(count))
        for i, count in zip((2, 10, 9, 100), (12, 9, 3, 4), strict=True)
    ]
    items += [
        (11, items[2][1]),
        items[0],
        (5, None),
        (6, "?!"),
        (None, "at all"),
        (7, "the end"),
    ]
    texts = [random_text(rng.randrange(60)) for _ in range(80)] + [
        "at",
        "all",
        "the the the " * 3000,
    ]
    rows = [
        *enumerate([*texts, f"{generate_text(rng, 100_000)} The End"]),
        *EDGE_CASE_ROWS,
    ]
    overlaps_df = find_overlaps(
        make_documents(spark, rows), make_benchmark(spark, items), 4, **sizes
    )
    actual = [
        (row.doc_id, row.n_words, row.n_hit, *row.item_ids)
        for row in overlaps_df.collect()
    ]
    assert Counter(actual) == Counter(
        (i, *brute_force_overlap(text, items, 4)) for i, text in set(rows)
    )


@pytest.mark.usefixtures("at_any_scale")
def test_redacts_overlaps_or_drops_contaminated_documents(spark):
    rows = [
        (1, "😀 é: One, two three FOUR! é two three four"),
        (2, "one two and three"),
        *EDGE_CASE_ROWS,
    ]
    input_df = make_documents(spark, rows)
    overlaps_df = find_overlaps(
        input_df, make_benchmark(spark, [(1, "one two three four")]), 3
    )
    redacted_df = redact_overlaps(input_df, overlaps_df)
    filtered_df = drop_contaminated(input_df, overlaps_df)
    assert redacted_df.columns == filtered_df.columns == input_df.columns
    assert Counter(values(filtered_df, "doc_id", "text")) == Counter(rows[1:])
    assert Counter(values(redacted_df, "doc_id", "text")) == Counter(
        [(1, "😀 é: [REMOVED]! é [REMOVED]"), *rows[1:]]
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        values(
            find_overlaps(make_documents(spark, []), make_benchmark(spark, [(1, "a")]))
        )
        == []
    )
    overlaps_df = find_overlaps(
        make_documents(spark, [(1, "a b"), (2, None)]), make_benchmark(spark, [])
    )
    assert sorted(values(overlaps_df, "n_words", "n_hit", "item_ids")) == [
        (0, 0, []),
        (2, 0, []),
    ]


def test_overlap_report_matches_reference_sql_on_sample_data(spark, larger_sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(
            str(Path(larger_sample_dir, f"{name}.parquet"))
        ).create_view(name)
    expected = connection.sql(stated_sql.BENCHMARK_OVERLAPS).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(
        queries.benchmark_overlaps(spark, larger_sample_dir).toArrow(), expected
    )

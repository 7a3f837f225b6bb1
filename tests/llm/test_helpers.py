"""Test the tokenization, span, sampling and join helpers shared by all operators."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, format_string, lit, struct

from ordermill.llm import spans
from ordermill.llm.rows import join_results, bounded_sample, sample_labelled_texts
from ordermill.llm.words import (
    PUNCTUATION_TOKENIZER,
    WHITESPACE_TOKENIZER,
    TokenizedTexts,
    iter_chunks,
)
from tests.builders import make_df, values
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents, labels

TEXTS = st.lists(st.none() | st.text("aB9_é😀\x00\x1c\x85\xa0 \t\n,"), max_size=6)


@pytest.mark.parametrize(
    ("splitter", "pattern"),
    [
        (WHITESPACE_TOKENIZER, rb"[^\x20\x09-\x0D]+"),
        (PUNCTUATION_TOKENIZER, rb"[a-z0-9\x80-\xff]+"),
    ],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_tokenizer_matches_reference_regex(splitter, pattern, texts):
    expected = [re.findall(pattern, (text or "").encode().lower()) for text in texts]
    tokenized = TokenizedTexts(pa.array(["cut off", *texts], pa.string())[1:], splitter)
    codes, vocabulary = tokenized.encoded()
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert vocabulary.take(codes).to_pylist() == [
        token for tokens in expected for token in tokens
    ]


def test_chunks_cover_batch_and_isolate_oversized_text():
    texts = pa.array(["ab", None, "x" * 50, "", "abc", "abcd"])
    assert list(iter_chunks(texts, 6)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_match_spans_use_code_point_offsets(spark):
    texts = [
        "",
        "none",
        "1",
        "😀1 é22 333",
        *("é7" * count for count in (2, 3, 4, 7, 8, 9, 3000)),
    ]
    spans_df = make_df(spark, {"text": "string"}, [(text,) for text in texts]).select(
        spans.find_match_spans(col("text"), "[0-9]+")
    )
    assert [list(map(tuple, row)) for row in values(spans_df)] == [
        [(*match.span(), match[0]) for match in re.finditer("[0-9]+", text)]
        for text in texts
    ]


def test_replace_spans_merges_overlapping_but_not_adjacent_spans(spark):
    text = "😀\n" * 1500
    input_spans = [(1020, 1030), (0, 2), (1, 9), (3, 4), (9, 10), (2990, 3000)]
    spans_col = array(
        *(
            struct(lit(start).alias("start"), lit(end).alias("end"))
            for start, end in input_spans
        )
    )
    result = spans.replace_spans(
        lit(text), spans_col, lambda span: format_string("<%d>", span.start)
    )
    assert values(spark.range(1).select(result.alias("text"))) == [
        f"<0><9>{text[10:1020]}<1020>{text[1030:2990]}<2990>"
    ]


@pytest.mark.usefixtures("at_any_scale")
@pytest.mark.parametrize("spread", [False, True])
def test_join_results_overwrites_same_named_columns_and_preserves_others(spark, spread):
    input_df = make_documents(spark, [(1, "a")] * 30 + [(None, "b"), (3, "c")])
    results_df = make_df(
        spark, {"blob": "bigint", "copy": "int"}, [(1, 10), (None, 20)]
    )
    joined_df = join_results(
        input_df, results_df, {"blob": col("doc_id")}, col("text") if spread else None
    )
    assert joined_df.columns == [
        "doc_id",
        "text",
        *(c for c in CONFLICTING_COLUMNS if c != "Copy"),
        "copy",
    ]
    assert Counter(values(joined_df, "doc_id", "copy", "blob", "_salt")) == {
        (1, 10, "extra", "extra"): 30,
        (None, 20, "extra", "extra"): 1,
        (3, None, "extra", "extra"): 1,
    }


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        values(bounded_sample(spark.range(0, 5000, 1, n), "id", 40)) for n in (1, 7)
    )
    assert first == second
    assert len(set(first)) == 40


def test_labels_are_averaged_across_duplicate_texts(spark):
    input_df = make_documents(
        spark, [(1, "a"), (2, "a"), (3, None), (4, "b"), (None, "c")]
    )
    labels_df = labels(
        spark, [(1, 1), (2, 0), (3, 1), (3, 1), (4, None), (None, 1), (8, 1)]
    )
    actual = values(sample_labelled_texts(input_df, labels_df, 10), "text", "label")
    assert sorted(actual) == [("", 1.0), ("a", 0.5)]

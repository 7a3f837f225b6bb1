"""Test mix targets against iterative redistribution, and the guarantees of systematic sampling."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from ordermill.llm import queries
from ordermill.llm.mixing import apply_mix, weight_by_name, weight_round_robin, plan_mix
from tests.builders import make_df, values
from tests.llm.corpora import EDGE_CASE_ROWS, table, with_conflicting_columns


def make_source_documents(spark, rows):
    schema = {"doc_id": "bigint", "text": "string", "source": "string"}
    return with_conflicting_columns(make_df(spark, schema, rows))


def size(text):
    return len((text or "").encode().split())


def compute_redistributed_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, itertools.cycle([5, 2, 1])))
    targets = {}
    while weights:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 3 * sizes[source]
            )
    return sizes, targets


def assert_valid_mixing_plan(plan_entries, rows):
    """Validate a plan given as (source, word count, copies, source size, target) per document."""
    sizes, targets = compute_redistributed_targets(rows)
    by_source = defaultdict(list)
    for source, word_count, copies, source_size, target in plan_entries:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        rate = target / source_size if source_size else 0
        assert math.floor(rate) <= copies <= math.ceil(rate) <= 3
        by_source[source].append((word_count, copies))
    assert by_source.keys() == sizes.keys()
    for source, entries in by_source.items():
        sampled_words = sum(word_count * copies for word_count, copies in entries)
        assert abs(sampled_words - targets[source]) <= max(entries)[0]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 40 + [
        "B",
        "a",
        "a",
        "a",
        "😀",
        "\uffff",
        "\uffff",
        None,
        None,
        None,
        "",
    ]
    regular_rows = [
        (i, "word\xa0 " * rng.randrange(40), rng.choice(sources)) for i in range(600)
    ]
    edge_cases = [(*row, "odd") for row in EDGE_CASE_ROWS]
    return [
        *regular_rows,
        *edge_cases,
        (700, None, "silent"),
        (701, "long " * 30_000, "long"),
    ]


@pytest.mark.usefixtures("as_at_scale")
def test_each_source_is_within_one_document_of_target(spark, rows):
    input_df = make_source_documents(spark, rows)
    plan_df = plan_mix(input_df, weight_round_robin([5, 2, 1]))
    plan_rows = plan_df.collect()
    plan_entries = [
        (r.source, r.size * r.rows, r.copies, r.source_size, r.target)
        for r in plan_rows
    ]
    assert_valid_mixing_plan(plan_entries, rows)

    expected = [
        (row.doc_id, row.size, copy + 1)
        for row in plan_rows
        for copy, _ in itertools.product(range(row.copies), range(row.rows))
    ]
    mixed = values(apply_mix(input_df, plan_df), "doc_id", "text", "copy")
    assert Counter(
        (doc_id, size(text), copy) for doc_id, text, copy in mixed
    ) == Counter(expected)


def test_plan_depends_on_seed_but_not_partitioning(spark):
    input_df = make_source_documents(
        spark, [(i, "one two", "ab"[i % 2]) for i in range(200)]
    )

    def sample_doc_ids(num_partitions, seed):
        plan_df = plan_mix(
            input_df.repartition(num_partitions),
            weight_by_name({"a": 1}),
            share=0.15,
            seed=seed,
        )
        return sorted(values(plan_df.filter("copies > 0"), "doc_id"))

    baseline_ids = sample_doc_ids(1, seed=1)
    assert len(baseline_ids) == 30 and not any(doc_id % 2 for doc_id in baseline_ids)
    assert baseline_ids == sample_doc_ids(5, seed=1) != sample_doc_ids(1, seed=2)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_source_documents(spark, [])
    assert (
        values(apply_mix(empty_df, plan_mix(empty_df, weight_round_robin([1])))) == []
    )


def test_source_mix_report_is_valid_on_sample_data(spark, larger_sample_dir):
    documents = table(larger_sample_dir, "documents", "doc_id", "text", "source")
    report = queries.source_mix(spark, larger_sample_dir).collect()
    assert {row.doc_id: row.size for row in report} == {
        i: size(text) for i, text, _ in documents
    }
    assert all(row.taken == row.size * row.copies for row in report)
    assert_valid_mixing_plan(
        [(r.source, r.size, r.copies, r.source_size, r.target) for r in report],
        documents,
    )

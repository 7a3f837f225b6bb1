"""Test multi-index hashing against linear scans."""

import math
from collections import defaultdict

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.binary_codes import Encoder, MultiIndex
from ordermill.llm.nearest import SearchSettings, find_nearest_neighbours
from tests.builders import values
from tests.llm.corpora import table, with_conflicting_columns


def make_vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def inner_product(a, b):
    total = 0.0
    for x, y in zip(a, b, strict=True):
        total += x * y
    return total


def recall(neighbours_df, rows, query_ids, k):
    """Return recall@k against a linear scan, asserting that scores and ordering are exact."""
    vectors_by_id = dict(rows)
    results = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(values(neighbours_df)):
        assert score == inner_product(vectors_by_id[query_id], vectors_by_id[vec_id])
        results[query_id].append((-score, vec_id))
        assert rank == len(results[query_id])
    assert sorted(results) == sorted(query_ids)
    hits = 0
    for query_id, result in results.items():
        assert len(result) == k and result == sorted(result)
        candidates = [
            (-inner_product(vectors_by_id[query_id], v), i)
            for i, v in rows
            if i != query_id
        ]
        hits += len(set(sorted(candidates)[:k]) & set(result))
    return hits / (k * len(query_ids))


@pytest.mark.parametrize("count", [1, 40, 3000])
def test_probing_finds_exactly_the_codes_within_hamming_radius(count):
    rng = np.random.default_rng(count)
    flips = rng.random((count, 64)) < rng.random((count, 1)) / 2
    codes = np.packbits(flips, axis=1).view(np.uint64).ravel() ^ np.uint64(
        0xF0E1D2C3B4A59687
    )
    index = MultiIndex(codes)
    for radius in range(65):
        expected = np.flatnonzero(np.bitwise_count(codes ^ codes[0]) <= radius)
        assert index.within(codes[0], radius).tolist() == expected.tolist()


def test_learned_projection_is_orthonormal():
    sample = np.random.default_rng(0).normal(size=(300, 80))
    projection = Encoder.fit(sample, np.linalg.norm(sample, axis=1).max()).projection
    assert projection.T @ projection == pytest.approx(np.eye(64), abs=1e-9)


def test_recall_on_sample_data(spark, larger_sample_dir):
    rows = table(larger_sample_dir, "embeddings", "vec_id", "embedding")
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 20 == 0]
    assert (
        recall(
            queries.nearest_embeddings(spark, larger_sample_dir), rows, query_ids, 20
        )
        >= 0.93
    )


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(8, 24))[rng.integers(8, size=900)] + rng.normal(
        size=(900, 24)
    )
    points *= rng.uniform(0.2, 3, size=(900, 1))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = make_vectors(spark, rows)
    small_shard_settings = SearchSettings(sample_rows=300, max_bytes=20_000)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 60"), 10, small_shard_settings
    )
    assert recall(neighbours_df, rows, range(60), 10) >= 0.93


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [0.0, 1.0]),
        (4, [-1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors_df = make_vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9.0, 9.0])]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id > 4"), 20
    )
    assert sorted(values(neighbours_df)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_returns_no_neighbours_without_other_vectors(spark):
    single_df = make_vectors(spark, [(1, [1.0])])
    empty_df = make_vectors(spark, [])
    for index_df, query_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert values(find_nearest_neighbours(index_df, query_df, 5)) == []

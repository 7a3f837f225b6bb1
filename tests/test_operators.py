"""Tests comparing generic operators with brute force on the small- and large-data code paths."""

import math
import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from ordermill.operators import distribution
from ordermill.operators.dedup import (
    range_partition_candidates,
    count_duplicates,
    keep_first,
)
from ordermill.operators.joins import (
    KeySet,
    attach,
    split_by_bloom_filter,
    size_in_bytes,
)
from ordermill.operators.ordering import renumber_rows, top_k, with_running_totals
from ordermill.operators.reshape import aggregate_to_rows, constant_rows
from ordermill.operators.sketches import approximate_quantiles, frequent_values
from ordermill.runtime.threads import run_concurrently
from tests.builders import make_df, physical_plan, settings, values


def make_numeric_df(spark, numbers):
    return make_df(spark, {"x": "double"}, [(x,) for x in numbers])


def test_keep_first_treats_null_as_one_key(spark):
    df = make_df(
        spark,
        {"id": "bigint", "no": "int"},
        [(1, 5), (None, 4), (1, 2), (None, 9), (2, 7)],
    )
    assert values(keep_first(df, ["id"], ["no"]).orderBy("no")) == [
        (1, 2),
        (None, 4),
        (2, 7),
    ]
    assert values(count_duplicates(df, "id")) == [2]


@pytest.mark.usefixtures("at_any_scale")
def test_attach_keeps_every_row_once_and_matches_null_keys(spark):
    keys = [7] * 300 + [None] * 200 + [8] * 200 + list(range(100))
    facts_df = make_df(spark, {"no": "int", "key": "bigint"}, enumerate(keys))
    names = {7: "hot", None: "unknown", 1: "rare", 500: "unused"}
    lookup_df = make_df(spark, {"key": "bigint", "name": "string"}, names.items())
    joined_df = attach(facts_df, lookup_df, ["key"], spread_by="no")
    assert values(joined_df.orderBy("no")) == [
        (i, key, names.get(key)) for i, key in enumerate(keys)
    ]


@pytest.mark.usefixtures("as_at_scale")
def test_attach_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    joined_df = attach(facts_df, lookup_df, ["key"], spread_by="id")
    partition_sizes = values(
        joined_df.groupBy(spark_partition_id()).agg(F.count("value").alias("n")), "n"
    )
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 4


def test_attach_broadcasts_lookup_only_within_threshold(spark):
    lookup_df = make_df(
        spark, {"id": "bigint", "text": "string"}, [(1, "x" * 1000), (2, None)]
    )
    assert size_in_bytes(lookup_df) == 2 * 24 + 1000

    def is_salted(threshold):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            joined_df = attach(spark.range(3), lookup_df, ["id"], spread_by="id")
            return "_salt" in joined_df._jdf.queryExecution().analyzed().toString()

    assert not is_salted("1048")
    assert is_salted("1047")


@pytest.mark.usefixtures("at_any_scale")
@pytest.mark.parametrize("batch", [[3, 5, 20], [None, 4], [None], []])
def test_key_set_matches_python_set_operations(spark, batch):
    existing_keys = {None, *range(10)}
    table_df = make_df(spark, {"id": "bigint"}, [(key,) for key in existing_keys])
    keys = KeySet(make_df(spark, {"id": "bigint"}, [(key,) for key in batch]), ["id"])
    assert Counter(values(keys.found_in(table_df))) == Counter(
        existing_keys & set(batch)
    )
    assert Counter(values(keys.removed_from(table_df))) == Counter(
        existing_keys - set(batch)
    )
    assert Counter(values(keys.absent_from(table_df))) == Counter(
        set(batch) - existing_keys
    )


def test_key_set_tracks_minimum_key_per_range(spark):
    batch_df = make_df(
        spark, {"id": "bigint"}, zip([-5, -4, 0, 9, 25, 29, 40, 99, None])
    )
    keys = KeySet(batch_df, ["id"], cuts=[0, 10, 20, 30, 40])
    assert (keys.lowest, keys.has_null) == ([-5, 0, 25, 40], True)


@pytest.mark.usefixtures("at_any_scale")
@pytest.mark.parametrize("within", [[], ["group"]])
def test_running_totals_accumulate_across_partitions(spark, within):
    rng = random.Random(0)
    groups = rng.choices(["a", "hot", "hot", "hot", "z", None], k=600)
    rows = [(group, row_no, rng.randrange(9)) for row_no, group in enumerate(groups)]
    totals_df = with_running_totals(
        make_df(spark, {"group": "string", "no": "int", "amount": "int"}, rows),
        [desc("amount"), "no"],
        {"rank": lit(1), "so_far": col("amount")},
        within,
    )

    def get_group_key(row):
        return (row[0] or "") if within else ""

    expected = {}
    for _, group_rows in groupby(
        sorted(rows, key=lambda r: (get_group_key(r), -r[2], r[1])), get_group_key
    ):
        _, row_numbers, amounts = zip(*group_rows)
        expected |= dict(zip(row_numbers, enumerate(accumulate(amounts), 1)))
    actual = {
        row_no: (rank, total)
        for row_no, rank, total in values(totals_df, "no", "rank", "so_far")
    }
    assert actual == expected


def test_top_k_breaks_ties_and_assigns_unique_ranks(spark):
    df = spark.range(101).selectExpr("100 - id AS key", "1 AS amount")
    assert values(top_k(df, [desc("amount"), "key"], 100), "key", "rank") == [
        (key, key + 1) for key in range(100)
    ]


_RNG = random.Random(3)
SERIES = {
    "one value": [4.5],
    "hot value": [9.99] * 500 + [_RNG.randrange(5000) / 100 for _ in range(500)],
    "neighbouring doubles": [1 + step * 2**-52 for step in range(3000)] + [1.001],
    "all magnitudes": [
        sign * 10.0**power for sign in (-1, 1) for power in range(-60, 300, 7)
    ],
    "infinite ends": [-math.inf, 0.0, 1.0, math.inf, math.inf],
}


@pytest.mark.parametrize("name", SERIES)
def test_order_statistics_are_exact(spark, name):
    sorted_values = sorted(SERIES[name])
    positions = {(len(sorted_values) - 1) * k // 7 for k in range(8)}
    counts = distribution.value_counts(
        make_numeric_df(spark, [*SERIES[name], None, math.nan]), ["x"]
    )
    stats = distribution.compute_order_statistics(counts, lambda series, n: positions)[
        "x"
    ]
    assert stats.n == len(sorted_values)
    assert stats.at == {position: sorted_values[position] for position in positions}


def test_describe_matches_numpy(spark):
    series = SERIES["hot value"]
    actual = values(distribution.describe(make_numeric_df(spark, series), ["x"]))[0]
    expected = [
        np.mean(series),
        np.std(series, ddof=1),
        *np.percentile(series, [0, 25, 50, 75, 100]),
    ]
    assert actual[:2] == ("x", len(series))
    assert actual[2:] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(
    "series", [[tenths / 10 for tenths in range(10, 51)], [2.0, 2.0]]
)
def test_histogram_matches_numpy(spark, series):
    histogram_df = distribution.histogram(
        make_numeric_df(spark, series), {"x": 20}
    ).orderBy("bin")
    counts, edges = np.histogram(series, bins=20)
    assert values(histogram_df, "lower_edge", "upper_edge", "weight") == list(
        zip(edges, edges[1:], counts)
    )


def test_frequent_values_meet_error_bounds_beyond_sketch_capacity(spark):
    df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 3 = 0, floor(log2(id + 1)), -id) AS x"
    )
    exact_counts = Counter(values(df))
    estimated_counts = {
        value: estimate
        for value, estimate, _ in values(frequent_values(df, col("x"), 0.01))
    }
    assert {
        value for value, count in exact_counts.items() if count >= 2000
    } <= estimated_counts.keys()
    assert all(
        exact_counts[value] >= 1000 and abs(exact_counts[value] - n) <= 500
        for value, n in estimated_counts.items()
    )


def test_approximate_quantiles_meet_rank_error_bound_beyond_sketch_capacity(spark):
    df = spark.range(0, 600_000, 1, 12).selectExpr(
        "id % 2 AS parity", "double(id) AS x"
    )
    actual = values(approximate_quantiles(df, "parity", ["x"], [0.2, 0.75]))
    assert {parity: n for parity, n, _ in actual} == {
        0: 300_000,
        1: 300_000,
        None: 600_000,
    }
    assert all(
        quantiles == pytest.approx([120_000, 450_000], abs=600)
        for _, _, quantiles in actual
    )


def test_aggregate_to_rows_returns_metrics_for_empty_input(spark):
    aggregates = {("it's",): F.count("*"), ("top",): F.max("id")}
    metrics_df = aggregate_to_rows(spark.range(0), aggregates, ["metric", "value"])
    assert values(metrics_df) == [("it's", 0), ("top", None)]


def test_constant_rows_preserves_values(spark):
    rows = [("a\\'b", 0.1 + 0.2, True), ("{x}", math.inf, False), (None, None, None)]
    actual = values(
        constant_rows(spark, {"a": "string", "b": "double", "c": "boolean"}, rows)
    )
    assert actual == rows


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: results.append(spark.range(6 // n).count()), [0, 2, 3]
        )
    assert sorted(results) == [2, 3]


@pytest.mark.usefixtures("at_any_scale")
def test_renumber_rows_assigns_consecutive_numbers_and_preserves_order(spark):
    original_numbers = [-(2**63), -4097, -1, 0, 7, *range(8190, 8200), 2**63 - 1]
    rows = [
        (part, row_no, row_no)
        for part in (None, "later")
        for row_no in original_numbers
    ]
    df = make_df(spark, {"part": "string", "old": "bigint", "no": "bigint"}, rows[::-1])
    actual = values(renumber_rows(df, "no", after=["part"]).orderBy("no"))
    assert actual == [
        (part, row_no, position) for position, (part, row_no, _) in enumerate(rows, 1)
    ]


@pytest.mark.usefixtures("as_at_scale")
def test_deduplication_uses_range_partitioning_without_hot_key_skew(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id DIV 3) AS key", "id")
    candidates_df = range_partition_candidates(df, "key", ["id"])
    assert candidates_df.filter("key IS NULL").count() == 1
    deduplicated_df = keep_first(candidates_df, ["key"], ["id"])
    assert (
        physical_plan(deduplicated_df)
        .partition("Exchange ")[2]
        .startswith("rangepartitioning")
    )
    assert sorted(values(deduplicated_df, "id")) == [0, *range(1, 30_000, 3)]


def test_bloom_filter_prunes_most_rows_when_keys_exceed_broadcast_threshold(spark):
    table_df = spark.range(20_000).selectExpr("nullif(id, 0) AS id")
    batch_df = table_df.filter("nvl(id, 0) % 20 = 0")
    expected_keys = {None, *range(20, 20_000, 20)}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        candidate_keys, pruned_keys = map(
            values, split_by_bloom_filter(table_df, batch_df, "id")
        )
        keys = KeySet(batch_df, ["id"])
        assert Counter(values(keys.found_in(table_df))) == Counter(expected_keys)
        assert sorted(values(keys.removed_from(table_df))) == [
            key for key in range(20_000) if key % 20
        ]
    assert expected_keys <= set(candidate_keys) and len(candidate_keys) < 2 * len(
        expected_keys
    )
    assert Counter(candidate_keys + pruned_keys) == Counter(values(table_df))

"""Tests that join keys small on disk (compressed) but large in memory are not broadcast."""

import re

import pytest

from ordermill.incremental.marts import IncrementalMart
from ordermill.incremental.orders import HISTORY, DeduplicatedOrders
from ordermill.operators.joins import KeySet
from ordermill.plans import marts
from ordermill.sources.keyed_tables import KeyedTable
from tests.builders import physical_plan, make_raw_df, settings, values

BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "100k"}


def get_join_strategies(df, join_type):
    """Return the join strategies in the physical plan for the given join type."""
    return set(re.findall(rf"(\w+)Join .*, {join_type}", physical_plan(df)))


def test_keys_are_broadcast_only_if_measured_size_is_within_threshold(spark, tmp_path):
    def make_parquet_df(start, end):
        spark.range(start, end, 1, 1).toDF("key").write.parquet(f"{tmp_path}/{end}")
        return spark.read.parquet(f"{tmp_path}/{end}")

    large_df = make_parquet_df(5000, 15_000)
    small_df = make_parquet_df(0, 10)
    with settings(spark, BROADCAST_SETTINGS):
        keys = KeySet(make_parquet_df(0, 10_000), ["key"])
        for result_df, strategy, expected in [
            (keys.found_in(large_df), "SortMerge", range(5000, 10_000)),
            (keys.removed_from(large_df), "SortMerge", range(10_000, 15_000)),
            (keys.absent_from(large_df), "SortMerge", range(5000)),
            (keys.absent_from(small_df), "BroadcastHash", range(10, 10_000)),
        ]:
            assert get_join_strategies(result_df, "Left(?:Semi|Anti)") == {strategy}
            assert sorted(values(result_df)) == list(expected)


@pytest.mark.parametrize(
    ("repeated", "method"), [(10, "BroadcastHash"), (5000, "SortMerge")]
)
def test_merge_broadcasts_matching_existing_keys_only_within_threshold(
    spark, tmp_path, monkeypatch, repeated, method
):
    strategies = []
    original_append = KeyedTable.append

    def spy_append(table, batch, df):
        strategies.append(get_join_strategies(df, "LeftOuter") & {method})
        original_append(table, batch, df)

    orders = DeduplicatedOrders(spark, f"{tmp_path}/orders")
    orders.merge(HISTORY, make_raw_df(spark, *[{}] * repeated), origin=HISTORY)
    monkeypatch.setattr(KeyedTable, "append", spy_append)
    with settings(spark, BROADCAST_SETTINGS):
        orders.merge("again, and two more", make_raw_df(spark, *[{}] * (repeated + 2)))
    assert strategies == [{method}]
    trend = IncrementalMart(spark, f"{tmp_path}/trend", marts.MONTHLY_TREND)
    trend.follow(orders)
    assert values(trend.read(), "nb_orders") == [repeated + 2]

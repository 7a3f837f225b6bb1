"""Tests that a larger orders table increases the task count rather than the task size."""

from collections import Counter

import pytest

from ordermill import queries
from ordermill.runtime import session
from tests.builders import make_raw_rows, write_data_folder

ORDERS, TASK_BYTES = 4000, 16_000
SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def coarse(spark):
    """Return a session that, without tuning, would process all orders in a single task."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", 1)
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    return new_session


@pytest.fixture
def run(coarse, tmp_path, monkeypatch):
    """Run a query in the `coarse` session on input several times the target task size."""
    monkeypatch.setattr(session, "TASK_BYTES", TASK_BYTES)
    orders = make_raw_rows(*[{}] * ORDERS)
    views = [{"view_id": 1}]
    data_dir = write_data_folder(tmp_path, raw_orders=orders, dashboard_views=views)
    return lambda query_name: queries.catalog()[query_name](coarse, data_dir)


def test_dashboard_report_uses_small_partitions(run, coarse):
    assert {row.total_orders for row in run("dashboard_report").collect()} == {ORDERS}
    assert int(coarse.conf.get(SPLIT_SIZE_SETTING)) == TASK_BYTES
    assert int(coarse.conf.get(INITIAL_PARTITIONS_SETTING)) > 4


def test_existing_finer_partition_settings_are_preserved(run, coarse):
    finer_settings = {SPLIT_SIZE_SETTING: "1k", INITIAL_PARTITIONS_SETTING: "500"}
    for key, value in finer_settings.items():
        coarse.conf.set(key, value)
    run("clean_orders")
    assert {key: coarse.conf.get(key) for key in finer_settings} == finer_settings


def test_merge_writes_history_with_multiple_tasks(run):
    merged_df = run("merge_new_orders")
    assert merged_df.count() == ORDERS
    assert len(merged_df.inputFiles()) > 2


def test_incremental_monthly_trend_uses_small_partitions(run, coarse):
    assert [row.nb_orders for row in run("incremental_monthly_trend").collect()] == [
        ORDERS
    ]
    assert int(coarse.conf.get(SPLIT_SIZE_SETTING)) == TASK_BYTES
    assert int(coarse.conf.get(INITIAL_PARTITIONS_SETTING)) > 4


def test_clean_orders_partitions_are_not_skewed(run):
    rows = run("clean_orders").selectExpr("spark_partition_id() AS task", "*").collect()
    partition_sizes = Counter(row.task for row in rows).values()
    assert sum(partition_sizes) == ORDERS and max(partition_sizes) < ORDERS / 2


def test_clean_orders_are_exported_with_multiple_tasks(run):
    exported_df = run("csv_export_round_trip")
    assert exported_df.count() == ORDERS
    assert len(exported_df.inputFiles()) > 2

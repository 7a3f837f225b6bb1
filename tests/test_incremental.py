"""Tests that incremental tables match a full rebuild regardless of batching, replay or failure."""

from datetime import date, datetime

import pytest

from ordermill import schema
from ordermill.incremental.feed import split_into_increments
from ordermill.incremental.marts import IncrementalMart, IncrementalProductTotals
from ordermill.incremental.orders import CorrectedOrders, DeduplicatedOrders
from ordermill.incremental.versions import OrderVersions
from ordermill.jobs import reports
from ordermill.operators.ordering import with_neighbour
from ordermill.plans import features, marts
from ordermill.queries import incremental, sql
from ordermill.sources import datasets
from tests.builders import collect_in_row_order, make_raw_df, values
from tests.comparison import connect
from tests.failures import run_with_failure_after_each_commit


def run_reference_sql(name, data_dir):
    return connect(data_dir).sql(sql.load_statements()[name]).to_arrow_table()


def test_increments_cover_the_feed_in_ascending_ranges(spark, awkward_dir):
    feed_df = datasets.order_feed(spark, awkward_dir)
    batches = [
        collect_in_row_order(batch_df, "row_no")
        for batch_df in split_into_increments(feed_df, 4).values()
    ]
    assert len(batches) > 2
    assert [row_no for batch in batches for row_no in batch] == collect_in_row_order(
        feed_df, "row_no"
    )


def test_duplicate_is_dropped_even_if_first_occurrence_was_invalid(spark, tmp_path):
    DeduplicatedOrders(spark, str(tmp_path)).merge(
        "monday", make_raw_df(spark, {"order_id": 8, "price": 0.0})
    )
    orders = DeduplicatedOrders(spark, str(tmp_path))
    orders.merge("tuesday", make_raw_df(spark, {"order_id": 8}, {"order_id": 9}))
    assert values(orders.read(), "order_id") == [9]


def test_upsert_fully_replaces_old_version_despite_failure_after_each_commit(
    spark, tmp_path
):
    history_df = make_raw_df(
        spark, {"total_revenue": 0.1}, {"product_id": 2, "order_date": "2023-06-01"}
    )
    correction = {
        "order_id": 2,
        "order_date": "2022-01-01",
        "total_revenue": 0.2,
        "review_count": None,
    }
    feed_df = make_raw_df(
        spark,
        {**correction, "extracted_at": datetime(2024, 3, 1)},
        {"order_id": 2, "total_revenue": 99.0},
        {"order_id": 1, "rating": 8.0},
        {"order_id": None},
    )

    def open_tables():
        return (
            CorrectedOrders(spark, f"{tmp_path}/orders"),
            IncrementalProductTotals(spark, f"{tmp_path}/products"),
            IncrementalMart(spark, f"{tmp_path}/months", marts.MONTHLY_TREND),
        )

    def run_job():
        orders, *downstream_tables = open_tables()
        orders.load_history(history_df)
        orders.upsert("monday", feed_df)
        for table in downstream_tables:
            table.follow(orders)

    assert run_with_failure_after_each_commit(run_job) == 6
    orders, product_totals, monthly_trend = open_tables()
    assert sorted(
        values(orders.read(), "order_id", "order_date", "review_count", "outcome")
    ) == [
        (1, date(2023, 5, 17), 5, "kept"),
        (2, date(2022, 1, 1), None, "updated"),
    ]
    assert collect_in_row_order(orders.unusable_rows(), "column_name") == [
        "rating",
        "order_id",
    ]
    actual = values(
        product_totals.read(), "product_id", "total_revenue", "avg_review_count"
    )
    assert actual == [(1, 0.3, 5)]
    assert values(monthly_trend.read()) == values(
        marts.MONTHLY_TREND.build(features.with_periods(orders.read()))
    )


def test_load_history_raises_after_upsert(spark, tmp_path):
    orders = CorrectedOrders(spark, str(tmp_path))
    orders.upsert("monday", make_raw_df(spark, {}))
    with pytest.raises(ValueError, match="history"):
        orders.load_history(make_raw_df(spark, {}))


def test_late_arriving_record_is_inserted_into_version_history(spark, tmp_path):
    def make_record(day, price):
        return {"order_id": 1, "extracted_at": datetime(2024, 1, day), "price": price}

    versions = OrderVersions(spark, str(tmp_path))
    versions.load_history(make_raw_df(spark, make_record(1, 10.0)))
    versions.record(
        "on time", make_raw_df(spark, make_record(2, 10.0), make_record(4, 10.0))
    )
    assert versions.read().count() == 1
    versions.record("held up", make_raw_df(spark, make_record(3, 99.0), first_row_no=3))
    assert sorted(
        values(versions.read(), "version_no", "price", "valid_from", "valid_to")
    ) == [
        (1, 10.0, datetime(2024, 1, 1), datetime(2024, 1, 3)),
        (2, 99.0, datetime(2024, 1, 3), datetime(2024, 1, 4)),
        (3, 10.0, datetime(2024, 1, 4), None),
    ]
    assert values(versions.as_of(datetime(2024, 1, 3)), "price") == [99.0]


def test_only_skewed_order_ids_are_split_across_partitions(
    spark, tmp_path, monkeypatch
):
    prices = [1.0, 1.0, 2.0, 1.0]
    records = [{"order_id": -1, "price": price} for price in prices * 50]
    records += [{"order_id": -2, "price": price} for price in prices] + [{}] * 10_000
    versions = OrderVersions(spark, str(tmp_path))
    split_order_ids = set()

    def spy_with_neighbour(df, *args, step):
        split_order_ids.update(values(df, "order_id"))
        return with_neighbour(df, *args, step)

    monkeypatch.setattr(
        "ordermill.incremental.versions.with_neighbour", spy_with_neighbour
    )
    versions.record("feed", make_raw_df(spark, *records))
    assert split_order_ids == {-1}
    versions_df = (
        versions.read().filter("order_id < 0").orderBy("order_id", "version_no")
    )
    actual = values(
        versions_df.selectExpr("order_id", "version_no", "price", "valid_to IS NULL")
    )
    assert actual == [
        (order_id, version, 2.0 - version % 2, version == latest_version)
        for order_id, latest_version in ((-2, 3), (-1, 101))
        for version in range(1, latest_version + 1)
    ]

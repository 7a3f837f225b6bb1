"""Persisted tables, initialized from the order history and updated incrementally from the feed.

The feed is applied in batches, and the first batch is replayed at the end to simulate a duplicate
delivery. The results show that the updates are idempotent.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill import schema
from ordermill.incremental.feed import split_into_increments
from ordermill.incremental.marts import IncrementalMart, IncrementalProductTotals
from ordermill.incremental.orders import HISTORY, CorrectedOrders, DeduplicatedOrders
from ordermill.incremental.versions import OrderVersions
from ordermill.incremental.withdrawals import RevocableOrders
from ordermill.plans import drift, marts
from ordermill.runtime.scratch import new_folder
from ordermill.sources import datasets

NUM_INCREMENTS = 2

#: Default time range of the deliveries to roll back. The end is exclusive.
BAD_PERIOD = (datetime(2024, 2, 13), datetime(2024, 2, 16))


def merge_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new orders from the feed into the clean orders, keeping the first row per order."""
    orders = DeduplicatedOrders(spark, new_folder(spark, "orders"))
    orders.merge(HISTORY, datasets.raw_orders(spark, data_dir), origin=HISTORY)
    for batch_name, batch_df in _build_feed_batches(spark, data_dir):
        orders.merge(batch_name, batch_df)
    return orders.read().drop(*schema.LINEAGE)


def upsert_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed corrections into the clean orders, keeping each order's latest valid version."""
    orders = CorrectedOrders(spark, new_folder(spark, "orders"))
    orders.load_history(datasets.raw_orders(spark, data_dir))
    for batch_name, batch_df in _build_feed_batches(spark, data_dir):
        orders.upsert(batch_name, batch_df)
    return orders.read()


def incremental_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly trend mart incrementally as new orders are merged from the feed."""
    orders = DeduplicatedOrders(spark, new_folder(spark, "orders"))
    trend = IncrementalMart(
        spark, new_folder(spark, "monthly-trend"), marts.MONTHLY_TREND
    )
    orders.merge(HISTORY, datasets.raw_orders(spark, data_dir), origin=HISTORY)
    trend.follow(orders)
    for batch_name, batch_df in _build_feed_batches(spark, data_dir):
        orders.merge(batch_name, batch_df)
        trend.follow(orders)
    return trend.read()


def incremental_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the product totals incrementally as corrections are upserted from the feed."""
    orders = CorrectedOrders(spark, new_folder(spark, "orders"))
    product_totals = IncrementalProductTotals(
        spark, new_folder(spark, "product-totals")
    )
    orders.load_history(datasets.raw_orders(spark, data_dir))
    product_totals.follow(orders)
    for batch_name, batch_df in _build_feed_batches(spark, data_dir):
        orders.upsert(batch_name, batch_df)
        product_totals.follow(orders)
    return product_totals.read()


def withdraw_bad_deliveries(
    spark: SparkSession, data_dir: str, period: tuple[datetime, datetime] = BAD_PERIOD
) -> DataFrame:
    """Roll back a period's deliveries and return the corrected orders with the effect on each."""
    orders = RevocableOrders(spark, new_folder(spark, "orders"))
    orders.load_history(datasets.raw_orders(spark, data_dir))
    orders.upsert("feed", datasets.order_feed(spark, data_dir))
    for batch_name in ("withdrawal", "repeated withdrawal"):
        orders.withdraw(batch_name, *period)
    return orders.effects("withdrawal")


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply feed corrections and return every version of each order with its validity interval."""
    versions = OrderVersions(spark, new_folder(spark, "versions"))
    versions.load_history(datasets.raw_orders(spark, data_dir))
    for batch_name, batch_df in _build_feed_batches(spark, data_dir):
        versions.record(batch_name, batch_df)
    return versions.read()


def segment_drift_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders whose quintile or top-revenue flag changes when the feed shifts the cutoffs."""
    history = datasets.raw_orders(spark, data_dir)
    feed = datasets.order_feed(spark, data_dir)
    return drift.compute_segment_drift(history, feed)


def _build_feed_batches(
    spark: SparkSession, data_dir: str
) -> list[tuple[str, DataFrame]]:
    batches = list(
        split_into_increments(
            datasets.order_feed(spark, data_dir), NUM_INCREMENTS
        ).items()
    )
    return batches + batches[:1]

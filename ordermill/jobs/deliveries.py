"""Incremental jobs that ingest a single delivery between full refreshes.

Their tables are initialised from the raw table, and reinitialised after a refresh overwrites it.
The jobs are idempotent: rerunning one for the same delivery completes any unfinished work.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from ordermill.incremental.marts import IncrementalMart, IncrementalProductTotals
from ordermill.incremental.orders import HISTORY, FeedRules, OrdersWithQuarantine
from ordermill.incremental.versions import OrderVersions
from ordermill.incremental.withdrawals import RevocableOrders
from ordermill.jobs import tables
from ordermill.plans import marts
from ordermill.sources.warehouse import Warehouse


def get_incremental_dir(warehouse: Warehouse) -> str:
    """Return the directory of the incremental tables for the current raw table version."""
    return f"{warehouse.root}/live/{warehouse.version(tables.RAW_ORDERS)}"


def merge_delivery(
    warehouse: Warehouse, name: str, raw: DataFrame, rules: FeedRules = FeedRules()
) -> DataFrame:
    """Insert the delivery's new orders and return the updated monthly trend."""
    spark = warehouse.spark
    incremental_dir = get_incremental_dir(warehouse)
    orders = OrdersWithQuarantine(spark, f"{incremental_dir}/first_orders", rules)
    orders.merge(HISTORY, warehouse.read(tables.RAW_ORDERS), origin=HISTORY)
    orders.merge(name, raw)
    trend = IncrementalMart(
        spark, f"{incremental_dir}/monthly_trend", marts.MONTHLY_TREND
    )
    trend.follow(orders)
    return trend.read()


def apply_corrections(
    warehouse: Warehouse, name: str, raw: DataFrame, rules: FeedRules = FeedRules()
) -> DataFrame:
    """Upsert the delivery, update the product totals and count the written orders by outcome."""
    orders, product_totals = _open_correction_tables(warehouse, rules)
    orders.upsert(name, raw)
    product_totals.follow(orders)
    return orders.changes(name).filter("sign = 1").groupBy("outcome").count()


def withdraw_deliveries(
    warehouse: Warehouse,
    name: str,
    start: datetime,
    end: datetime,
    rules: FeedRules = FeedRules(),
) -> DataFrame:
    """Roll back a period's corrections, update the product totals and count orders by effect."""
    orders, product_totals = _open_correction_tables(warehouse, rules)
    orders.withdraw(name, start, end)
    product_totals.follow(orders)
    return orders.effects(name).groupBy("effect").count()


def record_versions(
    warehouse: Warehouse, name: str, raw: DataFrame, rules: FeedRules = FeedRules()
) -> DataFrame:
    """Add the delivery to the version history and return row counts by version number."""
    versions = OrderVersions(
        warehouse.spark, f"{get_incremental_dir(warehouse)}/order_versions", rules
    )
    versions.load_history(warehouse.read(tables.RAW_ORDERS))
    versions.record(name, raw)
    return versions.read().groupBy("version_no").count().orderBy("version_no")


def _open_correction_tables(
    warehouse: Warehouse, rules: FeedRules
) -> tuple[RevocableOrders, IncrementalProductTotals]:
    spark = warehouse.spark
    incremental_dir = get_incremental_dir(warehouse)
    orders = RevocableOrders(spark, f"{incremental_dir}/corrected_orders", rules)
    orders.load_history(warehouse.read(tables.RAW_ORDERS))
    return orders, IncrementalProductTotals(spark, f"{incremental_dir}/product_totals")

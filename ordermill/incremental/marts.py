"""Marts maintained incrementally by applying signed deltas from an orders table.

Each mart applies its pending increments in the order they were committed to the orders table. It
can therefore resume wherever a previous run stopped, and the result always matches a full rebuild.
The full orders table is never re-aggregated.
"""

from collections.abc import Iterator
from itertools import takewhile
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermill import schema
from ordermill.plans import marts, totals
from ordermill.plans.features import with_fixed_segments, with_periods
from ordermill.runtime.scratch import staged
from ordermill.sources.batch_table import BatchTable
from ordermill.sources.keyed_tables import UpsertTable


class OrderChanges(Protocol):
    """An orders table that exposes a change feed for each increment."""

    def increments(self) -> Iterator[str]:
        """Return the increment names, newest first."""

    def changes(self, increment: str) -> DataFrame:
        """Return changed clean orders with a ``sign``: 1 for inserts, -1 for retractions."""


class IncrementalMart:
    """A small mart grouped by period, label or fixed band, fully overwritten on each increment.

    Overwriting lets a late-arriving order update the running totals and growth of all later periods.
    """

    def __init__(self, spark: SparkSession, path: str, mart: marts.Mart):
        self._mart = mart
        self._figures = [totals.ORDERS, *mart.figures]
        self._totals = totals.get_total_types(self._figures)
        self._table = BatchTable(spark, path, {**mart.table.columns, **self._totals})

    def follow(self, orders: OrderChanges) -> None:
        """Apply all pending increments from ``orders`` to the mart."""
        keys = self._mart.keys
        for increment in _unseen(orders, self._table):
            changes_df = with_fixed_segments(with_periods(orders.changes(increment)))
            existing_df = self._table.read().selectExpr(*keys, *self._totals)
            combined_df = existing_df.unionByName(
                totals.aggregate_signed(changes_df, keys, self._figures)
            )
            updated_df = totals.roll_up(combined_df, keys, self._figures).filter(
                "order_rows > 0"
            )
            self._table.replace(
                increment, self._mart.finish(updated_df, keep=tuple(self._totals))
            )

    def read(self) -> DataFrame:
        """Return the stored mart in its defined sort order."""
        table = self._mart.table
        return table.in_order(self._table.read().selectExpr(*table.columns))


class IncrementalProductTotals:
    """Per-product totals. The table grows with the catalogue, so only changed rows are upserted."""

    _KEYS = marts.BY_PRODUCT.keys
    _FIGURES = marts.BY_PRODUCT.figures

    def __init__(self, spark: SparkSession, path: str):
        columns = {
            **schema.get_column_types(*self._KEYS),
            **totals.get_total_types(self._FIGURES),
        }
        self._table = UpsertTable(spark, path, columns, self._KEYS)

    def follow(self, orders: OrderChanges) -> None:
        """Apply all pending increments from ``orders`` to the table."""
        for increment in _unseen(orders, self._table):
            self._apply(
                increment, orders.changes(increment).filter("product_id IS NOT NULL")
            )

    def read(self) -> DataFrame:
        """Return the metrics for each product and category with at least one order."""
        return marts.BY_PRODUCT.finish(self._table.current())

    def changed_totals(self, increment: str) -> DataFrame:
        """Return the new exact totals of products changed by an increment, excluding deletes."""
        return self._table.changes(increment).filter("sign = 1").drop("sign")

    def _apply(self, increment: str, changes_df: DataFrame) -> None:
        if not self._table.commits:
            self._store(
                increment, totals.aggregate_by(changes_df, self._KEYS, self._FIGURES)
            )
            return
        with staged(
            self._sum(totals.aggregate_signed(changes_df, self._KEYS, self._FIGURES))
        ) as delta_df:
            existing_df = self._table.lookup(delta_df)
            self._store(increment, self._sum(existing_df.unionByName(delta_df)))

    def _sum(self, partial_totals_df: DataFrame) -> DataFrame:
        return totals.roll_up(partial_totals_df, self._KEYS, self._FIGURES)

    def _store(self, increment: str, products_df: DataFrame) -> None:
        """Upsert product totals, deleting products with no remaining orders."""
        sign = expr("if(order_rows > 0, 1, -1)")
        self._table.apply(increment, products_df.withColumn("sign", sign))


def _unseen(orders: OrderChanges, target_table: BatchTable) -> list[str]:
    """Return the increments after the last one applied to ``target_table``, oldest first."""
    return list(
        takewhile(lambda name: not target_table.has(name), orders.increments())
    )[::-1]

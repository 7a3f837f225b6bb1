"""Corrected orders table that supports rolling back bad deliveries without a rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from ordermill import schema
from ordermill.functions.dates import utc_timestamp
from ordermill.incremental.orders import CorrectedOrders, FeedRules
from ordermill.operators.joins import KeySet
from ordermill.plans import cleaning
from ordermill.runtime.scratch import materialize, staged
from ordermill.sources.keyed_tables import InsertOnlyTable


class RevocableOrders(CorrectedOrders):
    """Corrected orders that also retain all delivered rows and overwritten historical versions.

    A row is applied only on its first delivery, so redelivering a withdrawn row has no effect.
    """

    def __init__(self, spark: SparkSession, path: str, rules: FeedRules = FeedRules()):
        super().__init__(spark, path, rules)
        row_key = ["order_id", "row_no"]
        self._delivered = InsertOnlyTable(
            spark, f"{path}/delivered", schema.RAW, row_key
        )
        self._withdrawn = InsertOnlyTable(
            spark, f"{path}/withdrawn", schema.RAW, row_key
        )
        self._originals = InsertOnlyTable(
            spark, f"{path}/originals", self.COLUMNS, ["order_id"]
        )

    def upsert(self, increment: str, raw: DataFrame) -> None:
        self._save_originals()
        super().upsert(
            increment, self._delivered.insert(increment, cleaning.deduplicate_feed(raw))
        )

    def withdraw(self, increment: str, start: datetime, end: datetime) -> None:
        """Roll back the feed rows with ``extracted_at`` in ``[start, end)``.

        Each order whose current version came from one of these rows reverts to its latest remaining
        row, falling back to its historical version. If neither exists, the order is deleted. The
        withdrawal is committed as a regular increment, so it propagates to downstream marts.
        """
        if self._table.has(increment):
            return
        self._save_originals()
        extracted_at = col("extracted_at")
        in_period = (extracted_at >= utc_timestamp(start)) & (
            extracted_at < utc_timestamp(end)
        )
        self._withdrawn.insert(increment, self._delivered.read().filter(in_period))

        candidate_ids = (
            self._withdrawn.read().filter(in_period).select("order_id").distinct()
        )
        with staged(self._table.lookup(candidate_ids).filter(in_period)) as affected:
            ids = affected.select("order_id")
            remaining = self._delivered.matching(ids).join(
                self._withdrawn.matching(ids), "row_no", "left_anti"
            )
            latest_remaining = self._latest_usable(remaining).join(
                affected.select("order_id", "outcome"), "order_id"
            )
            versions = (
                self._packed(affected, "old")
                .join(self._packed(latest_remaining, "earlier"), "order_id", "left")
                .join(
                    self._packed(self._originals.matching(ids), "original"),
                    "order_id",
                    "left",
                )
            )
            self._exchange(
                increment, versions.selectExpr("old", "nvl(earlier, original) AS new")
            )

    def withdrawn_rows(self) -> DataFrame:
        """Return the deduplicated withdrawn feed rows in raw form, including invalid ones."""
        return self._withdrawn.read()

    def effects(self, withdrawal: str) -> DataFrame:
        """Return the current orders plus those the withdrawal deleted, with an ``effect`` column.

        The effect is ``unchanged``, ``earlier_delivery``, ``history`` or ``removed``.
        """
        effect = """
            CASE WHEN max(sign) < 0 THEN 'removed'
                 WHEN bool_or(outcome = 'kept') THEN 'history'
                 ELSE 'earlier_delivery'
            END AS effect
        """
        changed = materialize(
            self.changes(withdrawal).groupBy("order_id").agg(expr(effect))
        )
        parts = self._table.current_around(withdrawal)
        keys = KeySet(changed, ["order_id"])
        older, orders = (part.select(*schema.CLEAN_ORDER) for part in parts)
        unchanged = older.union(keys.removed_from(orders)).withColumn(
            "effect", lit("unchanged")
        )
        return unchanged.unionByName(
            changed.join(keys.found_in(orders), "order_id", "left")
        )

    def _save_originals(self) -> None:
        """Archive the historical rows the last increment replaced. Call before any other write."""
        last = next(self.increments(), None)
        if last is not None:
            self._originals.insert(
                last, self.changes(last).filter("sign < 0 AND outcome = 'kept'")
            )

    def _packed(self, versions: DataFrame, alias: str) -> DataFrame:
        return versions.select("order_id", struct(*self.COLUMNS).alias(alias))

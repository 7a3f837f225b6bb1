"""Clean order tables loaded from a feed, keeping either the first or the latest row per order id.

Increments are named and idempotent: reapplying a name is a no-op, so an interrupted job can simply
be rerun. Both tables expose a per-increment change feed for ``incremental.marts`` to consume.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    format_string,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from ordermill import schema
from ordermill.functions.dates import parse_timestamp
from ordermill.operators.dedup import keep_first
from ordermill.operators.joins import broadcast_if_fits, size_in_bytes
from ordermill.plans import cleaning
from ordermill.runtime.scratch import staged
from ordermill.runtime.threads import run_concurrently
from ordermill.sources.keyed_tables import InsertOnlyTable, KeyedTable, UpsertTable

HISTORY, FEED = "history", "feed"

#: Error message for out-of-order rows. The merge fails so that increment boundaries cannot
#: determine which row is kept.
OUT_OF_ORDER_MESSAGE = (
    "arrived after a later row of its order; deliver in order, or accept arrival order"
)


@dataclass(frozen=True)
class FeedRules:
    """Validation options for incoming feed rows.

    Dates may use any of ``date_patterns``, as in the transform step. Under keep-first
    deduplication, a row raises an error if a previous increment already stored a later row of the
    same order. With ``arrival_order``, it is treated as a duplicate instead.
    """

    date_patterns: Sequence[str] = ()
    arrival_order: bool = False


class DeduplicatedOrders:
    """Orders deduplicated to the first row per id, as if all increments were cleaned in one batch.

    History rows take precedence over feed rows, then the lowest ``row_no`` is kept. Invalid first
    rows are also stored, because later rows with the same order id still count as duplicates.
    """

    COLUMNS = {
        "origin": "string",
        "row_no": "bigint",
        **schema.CLEAN_ORDER,
        **schema.LINEAGE,
    }

    def __init__(self, spark: SparkSession, path: str, rules: FeedRules = FeedRules()):
        self._rules = rules
        columns = {**self.COLUMNS, "ordered_at": "timestamp_ntz", "is_valid": "boolean"}
        self._table = KeyedTable(spark, f"{path}/first_rows", columns, ["order_id"])

    def increments(self) -> Iterator[str]:
        """Return the names of the applied increments, newest first."""
        return self._table.batches()

    def merge(self, increment: str, raw_df: DataFrame, origin: str = FEED) -> None:
        """Insert the orders in ``raw_df`` whose ids are not already stored."""
        if self._table.has(increment):
            return
        patterns = self._rules.date_patterns
        input_df = (
            raw_df if self._table.commits else cleaning.repartition_by_id_range(raw_df)
        )
        enriched_df = input_df.withColumns(
            {
                "origin": lit(origin),
                "ordered_at": parse_timestamp("order_date", patterns),
            }
        )
        first_rows_df = cleaning.strip_labels(
            cleaning.first_rows(enriched_df, date_patterns=patterns)
        )
        if not self._table.commits:
            self._table.append(increment, first_rows_df, arranged=True)
            return
        with staged(first_rows_df) as incoming_df:
            self._table.append(increment, self._unclaimed(incoming_df))

    def read(self) -> DataFrame:
        """Return all clean orders with the ``origin`` and ``row_no`` of their source rows."""
        return self.first_rows().filter("is_valid").selectExpr(*self.COLUMNS)

    def first_rows(self) -> DataFrame:
        """Return the first row per order id, with ``is_valid`` and the ``ordered_at`` timestamp."""
        return self._table.read()

    def changes(self, increment: str) -> DataFrame:
        """Return the clean orders inserted by an increment, each with ``sign`` 1."""
        return (
            self._table.read(increment)
            .filter("is_valid")
            .selectExpr(*self.COLUMNS, "1 AS sign")
        )

    def _unclaimed(self, incoming_df: DataFrame) -> DataFrame:
        fields = ("order_id", "origin", "row_no")
        existing_df = self._table.matching(incoming_df).select(
            struct(*fields).alias("claim")
        )
        # Each id has at most one stored row, so the incoming size bounds the broadcast size.
        lookup_df = broadcast_if_fits(
            existing_df, size_in_bytes(incoming_df.select(*fields))
        )
        is_new = when(isnull("claim"), True)
        if not self._rules.arrival_order:
            is_late = expr("origin = claim.origin AND row_no < claim.row_no")
            error = raise_error(
                format_string(f"row %d {OUT_OF_ORDER_MESSAGE}", "row_no")
            )
            is_new = is_new.when(is_late, error)
        return incoming_df.join(
            lookup_df, expr("order_id <=> claim.order_id"), "left"
        ).filter(is_new)


class OrdersWithQuarantine(DeduplicatedOrders):
    """Deduplicated orders with a ``quarantine`` table of full rejected rows and their reasons."""

    def __init__(self, spark: SparkSession, path: str, rules: FeedRules = FeedRules()):
        super().__init__(spark, path, rules)
        columns = {"origin": "string", **schema.SET_ASIDE}
        keys = ["row_no", "origin"]
        self.quarantine = InsertOnlyTable(spark, f"{path}/quarantine", columns, keys)

    def merge(self, increment: str, raw_df: DataFrame, origin: str = FEED) -> None:
        super().merge(increment, raw_df, origin)
        if self.quarantine.has(increment):
            return
        # Include earlier increments so a redelivered first row is not quarantined as a duplicate.
        existing_df = self._table.read()
        if self._table.commits > 1:
            existing_df = self._table.matching(raw_df.select("order_id").distinct())
        first_rows_df = existing_df.filter(col("origin") == origin).selectExpr(
            "row_no", "true AS is_first"
        )
        flagged_df = cleaning.deduplicate_feed(raw_df).join(
            first_rows_df, "row_no", "left"
        )
        rejected_df = cleaning.set_aside(
            flagged_df, cleaning.build_dedup_rule("is_first"), self._rules.date_patterns
        )
        self.quarantine.insert(
            increment, rejected_df.withColumn("origin", lit(origin)), costly=True
        )

    def verdicts(self) -> DataFrame:
        """Return each merged row's status: ``kept`` (with time and date) or a rejection reason."""
        id_columns = ["origin", "row_no", "order_id"]
        valid_df = self.first_rows().filter("is_valid")
        return valid_df.selectExpr(
            *id_columns, "'kept' AS verdict", "ordered_at", "order_date"
        ).unionByName(
            self.quarantine.read().selectExpr(*id_columns, "reason AS verdict"),
            allowMissingColumns=True,
        )


class CorrectedOrders:
    """Orders upserted to the latest valid row per id, ordered by ``extracted_at``, then ``row_no``.

    Invalid rows and rows without an order id are rejected. Stored rows retain their lineage, so
    increments may have arbitrary boundaries, overlap, and arrive in any order.
    """

    COLUMNS = {
        **schema.CLEAN_ORDER,
        "outcome": "string",
        "extracted_at": "timestamp_ntz",
        "row_no": "bigint",
    }

    def __init__(self, spark: SparkSession, path: str, rules: FeedRules = FeedRules()):
        self._spark = spark
        self._patterns = rules.date_patterns
        self._table = UpsertTable(spark, f"{path}/orders", self.COLUMNS, ["order_id"])
        self._unusable = InsertOnlyTable(
            spark, f"{path}/unusable", schema.SET_ASIDE, ["row_no"]
        )

    def increments(self) -> Iterator[str]:
        """Return the names of the applied increments, newest first."""
        return self._table.batches()

    def load_history(self, raw_df: DataFrame) -> None:
        """Initialize the table with cleaned historical orders. Valid feed rows supersede them."""
        if self._table.has(HISTORY):
            return
        if self._table.commits:
            raise ValueError("the history must be loaded before the first increment")
        partitioned_df = cleaning.repartition_by_id_range(raw_df)
        orders_df = cleaning.clean_orders(
            partitioned_df, date_patterns=self._patterns
        ).selectExpr(
            *schema.CLEAN_ORDER,
            "'kept' AS outcome",
            "CAST(NULL AS timestamp_ntz) AS extracted_at",
            "CAST(NULL AS bigint) AS row_no",
            "1 AS sign",
        )
        self._table.apply(HISTORY, orders_df, arranged=True)

    def upsert(self, increment: str, raw_df: DataFrame) -> None:
        """Upsert an increment's valid rows and quarantine the rest."""
        steps = (self._apply_usable, self._set_aside_unusable)
        run_concurrently(self._spark, lambda step: step(increment, raw_df), steps)

    def read(self) -> DataFrame:
        """Return all orders. ``outcome`` is relative to the history: kept, updated or inserted."""
        return self._table.current().selectExpr(*schema.CLEAN_ORDER, "outcome")

    def unusable_rows(self) -> DataFrame:
        """Return the deduplicated feed rows that failed validation, with the rejection reason."""
        return self._unusable.read()

    def changes(self, increment: str) -> DataFrame:
        """Return the row versions an increment wrote (``sign`` 1) and replaced (``sign`` -1)."""
        return self._table.changes(increment)

    def _set_aside_unusable(self, increment: str, raw_df: DataFrame) -> None:
        rejected_df = cleaning.set_aside(raw_df, cleaning.ORDER_ID_RULE, self._patterns)
        self._unusable.insert(increment, cleaning.deduplicate_feed(rejected_df))

    def _apply_usable(self, increment: str, raw_df: DataFrame) -> None:
        if self._table.has(increment):
            return
        with staged(self._latest_usable(raw_df)) as incoming_df:
            existing_df = self._table.lookup(incoming_df).selectExpr(
                "order_id", "struct(*) AS old"
            )
            upserts_df = incoming_df.join(existing_df, "order_id", "left").filter(
                "old.row_no IS NULL OR (extracted_at, row_no) > (old.extracted_at, old.row_no)"
            )
            outcome = expr(
                "if(old.outcome IN ('kept', 'updated'), 'updated', 'inserted')"
            )
            new_version = struct(*self.COLUMNS).alias("new")
            self._exchange(
                increment,
                upserts_df.withColumn("outcome", outcome).select("old", new_version),
            )

    def _latest_usable(self, raw_df: DataFrame) -> DataFrame:
        valid_df = cleaning.clean_corrections(raw_df, self._patterns).drop(
            "source_file"
        )
        return keep_first(
            valid_df, ["order_id"], [desc("extracted_at"), desc("row_no")]
        )

    def _exchange(self, increment: str, versions_df: DataFrame) -> None:
        """Replace each ``old`` row version with its ``new`` version. Either may be null."""
        changes_df = versions_df.selectExpr(
            "explode(map(1, new, -1, old)) AS (sign, version)"
        )
        self._table.apply(
            increment,
            changes_df.filter("version IS NOT NULL").select("version.*", "sign"),
        )

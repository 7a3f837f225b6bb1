"""Order version history (SCD Type 2), used to reproduce metrics reported before a correction."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from ordermill import schema
from ordermill.functions.dates import utc_timestamp
from ordermill.incremental.orders import HISTORY, FeedRules
from ordermill.operators.ordering import with_neighbour
from ordermill.operators.sketches import is_frequent
from ordermill.plans import cleaning
from ordermill.runtime.scratch import staged
from ordermill.sources.keyed_tables import InsertOnlyTable, UpsertTable


class OrderVersions:
    """SCD Type 2 table built from historical orders, then valid feed rows in extraction order.

    A record that differs from the previous one starts a new version, valid from its ``valid_from``
    until the next version's. All feed records are retained, because a late-arriving record can turn
    a previously unchanged record into a new version. Increments may therefore arrive in any order,
    and each recomputes only the orders it contains.
    """

    COLUMNS = {
        **schema.CLEAN_ORDER,
        "version_no": "int",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    }
    _REPORT = {
        **schema.CLEAN_ORDER,
        "valid_from": "timestamp_ntz",
        "feed_row_no": "bigint",
    }

    def __init__(self, spark: SparkSession, path: str, rules: FeedRules = FeedRules()):
        self._patterns = rules.date_patterns
        self._reports = InsertOnlyTable(
            spark, f"{path}/reports", self._REPORT, ["order_id", "feed_row_no"]
        )
        self._versions = UpsertTable(
            spark,
            f"{path}/versions",
            self.COLUMNS | self._REPORT,
            ["order_id", "version_no"],
        )

    def load_history(self, raw_df: DataFrame) -> None:
        """Store the cleaned historical orders as version 1."""
        if self._versions.has(HISTORY):
            return
        if self._versions.commits:
            raise ValueError("the history must be loaded before the first increment")
        initial_df = cleaning.clean_orders(
            cleaning.repartition_by_id_range(raw_df), date_patterns=self._patterns
        ).selectExpr(
            *schema.CLEAN_ORDER,
            "1 AS version_no",
            "extracted_at AS valid_from",
            "CAST(NULL AS timestamp_ntz) AS valid_to",
            "CAST(NULL AS bigint) AS feed_row_no",
            "1 AS sign",
        )
        self._versions.apply(HISTORY, initial_df, arranged=True)

    def record(self, increment: str, raw_df: DataFrame) -> None:
        """Merge an increment's valid rows into the version history."""
        if self._versions.has(increment):
            return
        valid_df = cleaning.deduplicate_feed(
            cleaning.clean_corrections(raw_df, self._patterns)
        )
        records_df = valid_df.withColumnsRenamed(
            {"extracted_at": "valid_from", "row_no": "feed_row_no"}
        )
        order_ids_df = (
            self._reports.insert(increment, records_df).select("order_id").distinct()
        )
        with staged(self._versions.lookup(order_ids_df)) as existing_df:
            history_df = existing_df.filter("feed_row_no IS NULL").select(*self._REPORT)
            with staged(
                history_df.unionByName(self._reports.matching(order_ids_df))
            ) as combined_df:
                # Adding a record never reduces the number of versions, so no deletes are needed.
                changes_df = (
                    _versions(combined_df)
                    .select(*existing_df.columns)
                    .exceptAll(existing_df)
                )
                self._versions.apply(increment, changes_df.withColumn("sign", lit(1)))

    def read(self) -> DataFrame:
        """Return all versions. Each order's current version has a null ``valid_to``."""
        return self._versions.current().select(*self.COLUMNS)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a point-in-time snapshot of the orders as known at ``timestamp``."""
        as_of_ts = utc_timestamp(timestamp)
        not_expired = isnull("valid_to") | (col("valid_to") > as_of_ts)
        return self.read().filter((col("valid_from") <= as_of_ts) & not_expired)


def _versions(records_df: DataFrame) -> DataFrame:
    """Derive versions from ``records_df``, which must hold all records for each of its orders.

    To handle skew, hot order ids are processed in slices. All other orders need only a single
    shuffle.
    """
    sort_keys = [isnotnull("feed_row_no"), "valid_from", "feed_row_no"]
    partition_keys = ["order_id"]
    tracked_values = struct(*schema.ORDER)

    def filter_changed(lagged_df: DataFrame) -> DataFrame:
        return lagged_df.filter(~tracked_values.eqNullSafe(col("neighbour"))).select(
            *records_df.columns
        )

    is_hot_key = is_frequent(records_df, "order_id")
    skewed_df = filter_changed(
        with_neighbour(
            records_df.filter(is_hot_key),
            sort_keys,
            partition_keys,
            tracked_values,
            step=-1,
        )
    )
    skewed_df = with_neighbour(
        skewed_df, sort_keys, partition_keys, col("valid_from"), step=1
    )

    window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
    non_skewed_df = filter_changed(
        records_df.filter(~is_hot_key).withColumn(
            "neighbour", lag(tracked_values).over(window)
        )
    )
    non_skewed_df = non_skewed_df.withColumns(
        {
            "position": row_number().over(window),
            "neighbour": lead("valid_from").over(window),
        }
    )
    return skewed_df.unionByName(non_skewed_df).selectExpr(
        *records_df.columns, "int(position) AS version_no", "neighbour AS valid_to"
    )

"""Streaming jobs that clean, quarantine and label orders from the feed.

Deduplication keeps the first row to arrive per order, so deliveries must be in ``row_no`` order.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill import schema
from ordermill.incremental.orders import (
    FeedRules,
    DeduplicatedOrders,
    OrdersWithQuarantine,
)
from ordermill.operators.joins import attach
from ordermill.operators.reshape import union_all
from ordermill.plans import totals
from ordermill.plans.features import (
    QUANTILE_COLUMNS,
    SegmentEdges,
    with_quantile_segments,
)
from ordermill.runtime.scratch import staged
from ordermill.sources.batch_table import BatchTable
from ordermill.sources.warehouse import MissingTableError, Warehouse
from ordermill.streaming.job import StreamJob

#: One row per product, plus one row with a null ``product_id`` that holds the segment edges.
_BASELINE_SCHEMA = {
    "product_id": "bigint",
    "usual_price": "double",
    "price_edges": "array<double>",
    "top_revenue": "double",
}


class OrderCleaner(StreamJob):
    """Deduplicates and validates orders, routing each feed row to ``orders`` or ``quarantine``."""

    def __init__(
        self, spark: SparkSession, job_dir: str, rules: FeedRules = FeedRules()
    ):
        super().__init__(spark, job_dir)
        self.orders = OrdersWithQuarantine(spark, f"{job_dir}/orders", rules)
        self.quarantine = self.orders.quarantine

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        self.orders.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return the cleaned orders."""
        return self.orders.read().select("row_no", *schema.ORDER, "extracted_at")


def publish_baseline(orders_df: DataFrame, warehouse: Warehouse) -> None:
    """Publish the segment edges and mean product prices of cleaned orders for ``OrderLabeller``.

    Both are committed atomically as a new version. The old files are kept for in-flight batches.
    """
    with staged(orders_df.select("product_id", *QUANTILE_COLUMNS)) as history_df:
        edges = SegmentEdges.of(history_df)
        edges_df = warehouse.spark.range(1, numPartitions=1).select(
            lit(list(edges.prices)).cast("array<double>").alias("price_edges"),
            lit(edges.top_revenue).cast("double").alias("top_revenue"),
        )
        totals_df = totals.aggregate_by(
            history_df.dropna(subset="product_id"), ["product_id"], [totals.MEAN_PRICE]
        )
        prices_df = totals_df.withColumn("usual_price", totals.MEAN_PRICE.column())
        _get_baseline_table(warehouse).replace(
            uuid.uuid4().hex, union_all([prices_df, edges_df])
        )


class OrderLabeller(StreamJob):
    """Labels each batch's new orders using the latest baseline published to a warehouse.

    Incoming orders never change the segment edges, and existing labels are never updated.
    """

    COLUMNS = {
        **schema.get_column_types(
            "row_no", "order_id", "product_id", "price_segment", "is_top_revenue"
        ),
        "usual_price": "double",
    }

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        baseline: Warehouse,
        rules: FeedRules = FeedRules(),
    ):
        super().__init__(spark, job_dir)
        if not _get_baseline_table(baseline).commits:
            raise MissingTableError(
                f"no baseline has been published to {baseline.root}"
            )
        self.orders = DeduplicatedOrders(spark, f"{job_dir}/orders", rules)
        self.labelled = BatchTable(spark, f"{job_dir}/labelled_orders", self.COLUMNS)
        self._warehouse = baseline

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        self.orders.merge(batch_id, batch_df)
        baseline_df = _get_baseline_table(self._warehouse).read()
        edges = (
            baseline_df.filter("product_id IS NULL")
            .select("price_edges", "top_revenue")
            .first()
        )
        prices_df = baseline_df.filter("product_id IS NOT NULL").select(
            "product_id", "usual_price"
        )
        new_orders_df = with_quantile_segments(
            self.orders.changes(batch_id), SegmentEdges(*edges)
        )
        self.labelled.append(
            batch_id, attach(new_orders_df, prices_df, ["product_id"], "row_no")
        )

    def result(self) -> DataFrame:
        """Return the labelled orders."""
        return self.labelled.read()


def _get_baseline_table(warehouse: Warehouse) -> BatchTable:
    return BatchTable(warehouse.spark, f"{warehouse.root}/baseline", _BASELINE_SCHEMA)

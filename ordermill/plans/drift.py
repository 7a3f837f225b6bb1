"""Segment drift: how the next refresh will reclassify orders that are already reported."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ordermill.operators.distribution import value_counts
from ordermill.plans import cleaning, totals
from ordermill.plans.features import QUANTILE_COLUMNS, SegmentEdges
from ordermill.runtime.scratch import materialize


def compute_segment_drift(raw_history: DataFrame, raw_feed: DataFrame) -> DataFrame:
    """Group historical orders by price quintile and top-revenue flag, before and after the feed.

    New orders in the feed shift the segment edges but are excluded from the totals.
    """
    combined = raw_history.withColumn("is_new", lit(False)).unionByName(
        raw_feed.withColumn("is_new", lit(True))
    )
    orders = materialize(
        cleaning.clean_orders(combined, order_by=["is_new", "row_no"]).select(
            "is_new", *QUANTILE_COLUMNS
        )
    )
    counts = value_counts(orders, QUANTILE_COLUMNS, by=["is_new"])
    old_edges = SegmentEdges.from_counts(counts.filter("NOT is_new"))
    new_edges = SegmentEdges.from_counts(counts)
    labels = {
        "old_segment": old_edges.price_segment(),
        "new_segment": new_edges.price_segment(),
        "old_top": old_edges.is_top_revenue(),
        "new_top": new_edges.is_top_revenue(),
    }
    metrics = {"order_count": totals.ORDERS, "revenue": totals.REVENUE}
    history = orders.filter("NOT is_new").withColumns(labels)
    transitions = totals.aggregate_by(history, list(labels), metrics.values())
    return transitions.select(*labels, *totals.columns(metrics))

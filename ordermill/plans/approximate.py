"""Approximate metrics from bounded-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
)

from ordermill.operators.sketches import approximate_quantiles, frequent_values
from ordermill.plans.features import QUANTILE_COLUMNS

#: The cut points for quintiles and quartiles.
EDGE_PERCENTILES = (20, 25, 40, 50, 60, 75, 80)

#: 2**14 registers give an HLL sketch of at most 16 KB, with a standard error of 0.8%.
_SKETCH_BITS = 14

_PERIOD_PATH = ("product_category", "year", "month")


def segment_edges(
    orders: DataFrame, percentiles: Sequence[int] = EDGE_PERCENTILES
) -> DataFrame:
    """Estimate price and revenue percentiles per category and overall (null category)."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = approximate_quantiles(
        orders, "product_category", QUANTILE_COLUMNS, probabilities
    )
    unpivoted_df = quantiles_df.unpivot(
        ["product_category", "n"], list(QUANTILE_COLUMNS), "column_name", "edges"
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "edges")
    return unpivoted_df.select(
        "*", explode(percentile_map).alias("percentile_no", "edge")
    ).select("product_category", "column_name", "percentile_no", "n", "edge")


def product_sketches(orders: DataFrame) -> DataFrame:
    """Return order counts and product HLL sketches by category and month. Needs period columns."""
    return orders.groupBy(*_PERIOD_PATH).agg(
        count("*").alias("order_count"),
        hll_sketch_agg("product_id", _SKETCH_BITS).alias("sketch"),
    )


def distinct_products(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct product counts, rolled up by category, year and month (``depth`` 0 is all).

    Merging sketches does not double-count products, so the orders do not need to be rescanned.
    """
    grouping_sql = " + ".join(f"grouping({level})" for level in _PERIOD_PATH)
    rollup_df = sketches_df.rollup(*_PERIOD_PATH).agg(
        expr(f"{len(_PERIOD_PATH)} - int({grouping_sql}) AS depth"),
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("products"),
    )
    return rollup_df.select("depth", *_PERIOD_PATH, "order_count", "products")


def frequent_products(orders: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all products with at least ``min_share`` of orders, and none with under half that."""
    frequent_df = frequent_values(orders, col("product_id"), min_share)
    return frequent_df.withColumnsRenamed(
        {"value": "product_id", "estimate": "estimated_orders"}
    )

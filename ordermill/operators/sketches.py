"""Single-pass estimates of frequent values and quantiles using bounded-size sketches.

Each task produces a sketch of a few hundred KB, and a large job has a hundred thousand tasks, so
sketches are merged in two stages: first within groups of tasks, then across the groups.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    xxhash64,
)

_TASK_GROUPS = 256

#: Counters per ``1 / min_share``. The maximum error is 3.5 n divided by the number of counters.
_COUNTERS = 16

#: The size of a quantile sketch. Its rank error is below 0.0004 n with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192


def frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return each frequent ``value``, its count ``estimate``, and the exact non-null total ``n``.

    Every value with a share of at least ``min_share`` is reported, and none with less than half
    that share. Estimates are within ``min_share * n / 4`` of the true counts.
    """
    max_reported = math.ceil(2 / min_share)
    max_tracked = math.ceil(_COUNTERS / min_share)
    values_df = df.select(value.alias("value")).filter("value IS NOT NULL")
    partial_df = _group_by_task(values_df).agg(
        expr(f"approx_top_k_accumulate(value, {max_tracked}) AS sketch"),
        count("*").alias("n"),
    )
    # Without a grouping key, Spark's combine fails in any task that has no sketch to merge.
    merged_df = partial_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("n").alias("n"),
    )
    top_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_reported})) AS (value, estimate)",
        "n",
    )
    return top_df.filter(col("estimate") >= col("n") * (0.75 * min_share))


def is_frequent(df: DataFrame, key: str, min_share: float = 0.001) -> Column:
    """Return a predicate matching the hot keys found by ``frequent_values``, null included."""
    key_hash = xxhash64(key)
    hot_hashes = ", ".join(
        f"{row.value}L" for row in frequent_values(df, key_hash, min_share).collect()
    )
    return expr(f"xxhash64(`{key}`) IN ({hot_hashes})") if hot_hashes else lit(False)


def approximate_quantiles(
    df: DataFrame, by: str, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return ``n`` and a quantile array per column, for each ``by`` group and overall (null key).

    The sketch is randomized, so estimates for large groups vary slightly between runs.
    """
    partial_df = _group_by_task(df, by).agg(
        count("*").alias("n"),
        *(
            kll_sketch_agg_double(name, _QUANTILE_SKETCH_SIZE).alias(name)
            for name in columns
        ),
    )

    def estimate_quantiles(name: str) -> Column:
        merged = kll_merge_agg_double(name, _QUANTILE_SKETCH_SIZE)
        return kll_sketch_get_quantile_double(merged, lit(list(probabilities))).alias(
            name
        )

    return partial_df.rollup(by).agg(
        F.sum("n").alias("n"), *map(estimate_quantiles, columns)
    )


def _group_by_task(df: DataFrame, *keys: str) -> GroupedData:
    tagged_df = df.withColumn("_task_group", spark_partition_id() % _TASK_GROUPS)
    return tagged_df.groupBy(*keys, "_task_group")

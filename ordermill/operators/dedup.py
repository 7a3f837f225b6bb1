"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ordermill.operators.joins import split_by_bloom_filter
from ordermill.operators.sketches import is_frequent
from ordermill.runtime.scratch import materialize


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order. Null keys are treated as equal.

    Spark plans this pattern with a window group limit before the shuffle, so even a heavily
    skewed key shuffles only one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def range_partition_candidates(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the candidate rows by key so that ``keep_first`` needs no further shuffle.

    Rows that will be written by key range are then shuffled once instead of twice. Hot keys are
    deduplicated first to avoid skewed partitions. The input is scanned several times.
    """
    is_hot = is_frequent(df, key)
    candidates_df = df.filter(~is_hot).union(
        keep_first(df.filter(is_hot), [key], order_by)
    )
    return candidates_df.repartitionByRange(key)


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows on an integer key into possible duplicates and rows known to be unique.

    Only the keys are shuffled, and that step runs eagerly. Null keys are treated as equal. The
    input is scanned several times, so it should be materialized.
    """
    key_counts_df = df.groupBy(key).agg(count("*").alias("_copies"))
    return split_by_bloom_filter(
        df, materialize(key_counts_df.filter("_copies > 1").select(key)), key
    )


def count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return one row whose ``surplus`` counts rows beyond the first per key, including null."""
    key_counts_df = df.groupBy(key).agg(count("*").alias("copies"))
    return key_counts_df.selectExpr("coalesce(sum(copies - 1), 0) AS surplus")

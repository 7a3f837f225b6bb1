"""Distributed ranks and running totals for data too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from ordermill.operators.joins import attach
from ordermill.runtime.scratch import materialize

#: Row numbers that differ only in this many low-order bits belong to the same block.
_BLOCK_BITS = 12


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. A per-task limit avoids a global sort."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running sums of the ``totals`` expressions, restarting for each group of ``within``.

    A running sum of 1 gives a row number. A plain window would send a whole group to one task.
    Instead, rows are range-partitioned about evenly, regardless of group size. Each partition is
    summed independently and offset by the group's total in the preceding partitions.
    """
    ranged_df = df.repartitionByRange(*within, *order_by)
    # Range boundaries are sampled, so materialize to keep partitions consistent across both reads.
    partitioned_df = materialize(ranged_df.withColumn("_slice", spark_partition_id()))

    # Only a partition's last group can continue into the next, so each yields at most one offset.
    subtotals_df = partitioned_df.groupBy(
        "_slice", struct(*within).alias("_group")
    ).agg(*(F.sum(value).alias(name) for name, value in totals.items()))
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = subtotals_df.select(
        "_slice",
        "_group",
        F.row_number().over(group_window).alias("_part"),
        struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in totals)
        ).alias("_carried"),
    ).filter("_part > 1")

    running_window = (
        Window.partitionBy("_slice", *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = partitioned_df.withColumn("_group", struct(*within)).join(
        broadcast(offsets_df), ["_slice", "_group"], "left"
    )
    running_totals = [
        (F.sum(value).over(running_window) + zeroifnull(f"_carried.{name}")).alias(name)
        for name, value in totals.items()
    ]
    return joined_df.select(*df.columns, *running_totals)


def renumber_rows(
    df: DataFrame, number_column: str, after: Sequence[str] = ()
) -> DataFrame:
    """Replace ``number_column`` with a 1-based row number, ordered by ``after`` and then itself.

    ``number_column`` must be non-null and unique within each ``after`` group. Only blocks of
    adjacent numbers are ranked, and a block lists its members only if it has gaps. The input is
    scanned more than once, but is not shuffled as long as the blocks can be broadcast.
    """
    keys = [*after, "_block"]
    offset = col(number_column).bitwiseAND(2**_BLOCK_BITS - 1).cast("short")
    with_block_df = df.withColumn("_block", shiftright(number_column, _BLOCK_BITS))
    has_gaps = F.max(offset) - F.min(offset) >= count("*")
    blocks_df = with_block_df.groupBy(*keys).agg(
        count("*").alias("_size"),
        F.min(offset).alias("_low"),
        when(has_gaps, sort_array(collect_list(offset))).alias("_members"),
    )
    ranked_df = materialize(
        with_running_totals(blocks_df, keys, {"_end": col("_size")})
    )
    rank_in_block = coalesce(
        array_position("_members", offset), offset - col("_low") + 1
    )
    row_number = col("_end") - col("_size") + rank_in_block
    return (
        attach(with_block_df, ranked_df, keys, number_column)
        .withColumn(number_column, row_number)
        .select(*df.columns)
    )


def with_neighbour(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str],
    value: Column,
    step: int,
) -> DataFrame:
    """Add each row's ``position`` in its group, and the value at offset ``step`` as ``neighbour``.

    This is ``lead`` or ``lag`` for groups of any size. The columns of ``within`` must not be null.
    """
    ranked_df = with_running_totals(df, order_by, {"position": lit(1)}, within)
    shifted_position = (col("position") - step).alias("position")
    shifted_df = ranked_df.select(*within, shifted_position, value.alias("neighbour"))
    return ranked_df.join(shifted_df, [*within, "position"], "left")

"""Joins that broadcast only when the measured size allows it, and otherwise salt hot keys.

All join key comparisons are null-safe: null matches null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    col,
    expr,
    get,
    lit,
    pmod,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from ordermill.operators.sketches import frequent_values
from ordermill.runtime.scratch import materialize

#: Size of a field's fixed-width slot in a Spark row. Each row has one more for its null bitmap.
_SLOT_BYTES = 8

#: A nested value takes up to roughly this many times the size of its string representation.
_BYTES_PER_PRINTED_BYTE = 4

#: Minimum share of rows for hot key detection. Skew from rarer keys is left to AQE.
_MIN_HOT_SHARE = 0.001


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df``. This scans it, so it should be materialized."""
    return df.selectExpr(_total_bytes_sql(df)).first()[0]


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Whether so many bytes are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return size_bytes <= spark._jconf.autoBroadcastJoinThreshold()


def broadcast_if_fits(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` fits the threshold, otherwise a sort-merge join.

    Without a hint, Spark decides by compressed file size. It then gives every task a hash table
    that is many times larger and cannot spill.
    """
    return (
        broadcast(df)
        if fits_broadcast(df.sparkSession, size_bytes)
        else df.hint("merge")
    )


def attach(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    lookup_size: int | None = None,
) -> DataFrame:
    """Left join ``fact_df`` to ``lookup_df``, which must have one row per key.

    A small lookup is broadcast. A large one uses a shuffle join, with hot keys salted by
    ``spread_by``, a high-cardinality column of ``fact_df``. Both sides may be scanned twice, so
    they should be stored or materialized. Pass a known upper bound in bytes as ``lookup_size`` to
    skip measuring the lookup.
    """
    size_bytes = size_in_bytes(lookup_df) if lookup_size is None else lookup_size
    if fits_broadcast(fact_df.sparkSession, size_bytes):
        return _join(fact_df, broadcast(lookup_df), keys, "left")

    hot_keys_df = _find_hot_keys(fact_df, keys)
    salted_df = _with_salt_counts(fact_df, keys, hot_keys_df).withColumn(
        "_salt", pmod(xxhash64(spread_by), "_ways")
    )
    replicated_df = _with_salt_counts(lookup_df, keys, hot_keys_df).withColumn(
        "_salt", expr("explode(sequence(0L, _ways - 1))")
    )
    return _join(
        salted_df.drop("_ways"), replicated_df.drop("_ways"), [*keys, "_salt"], "left"
    ).drop("_salt")


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows on an integer key into possible matches in ``other_df`` and definite non-matches.

    The keys of ``other_df`` are hashed into a Bloom filter sized to the broadcast threshold. Only
    rows that pass the filter need to be shuffled for an exact join.
    """
    num_words = df.sparkSession._jconf.autoBroadcastJoinThreshold() // (3 * _SLOT_BYTES)
    if num_words < 1:
        return df, df.limit(0)
    hash_sql = f"xxhash64(bigint(`{key}`))"
    word_index = expr(f"pmod({hash_sql} >> 6, {num_words})")
    bit_mask = expr(f"shiftleft(1L, int({hash_sql} & 63))")
    bloom_df = other_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    bloom_columns = bloom_df["_word"], bloom_df["_bits"]
    joined_df = df.join(broadcast(bloom_df), word_index == bloom_df["_word"], "left")
    might_match = zeroifnull(bloom_df["_bits"]).bitwiseAND(bit_mask) != 0
    return joined_df.filter(might_match).drop(*bloom_columns), joined_df.filter(
        ~might_match
    ).drop(*bloom_columns)


class KeySet:
    """The keys of a materialized batch, for semi and anti joins with a much larger table.

    The first key column must be numeric. ``cuts`` are the boundaries that split it into half-open
    ranges, and ``lowest`` lists the batch's minimum value in each non-empty range. If the batch's
    keys can be broadcast, the table is not shuffled. Otherwise, only its candidate matches are.
    """

    def __init__(self, batch: DataFrame, keys: Sequence[str], cuts: Sequence[int] = ()):
        self._batch, self._keys = batch, list(keys)
        key = col(keys[0])
        ranges_df = batch.groupBy(_count_up_to(key, cuts), key.isNull()).agg(
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            expr(_total_bytes_sql(batch.select(*keys))).alias("size"),
        )
        range_stats = ranges_df.collect()
        self.lowest = sorted(row.low for row in range_stats if row.low is not None)
        self.has_null = len(self.lowest) < len(range_stats)
        self._highest = max(
            (row.high for row in range_stats if row.low is not None), default=None
        )
        self._size = sum(row.size for row in range_stats)
        self._is_small = fits_broadcast(batch.sparkSession, self._size)

    def found_in(self, table_df: DataFrame) -> DataFrame:
        """Return table rows whose key is in the batch, pushing its key range down to the scan."""
        key = col(self._keys[0])
        in_range = key.between(min(self.lowest, default=None), self._highest)
        table_df = table_df.filter(
            in_range | key.isNull() if self.has_null else in_range
        )
        if not self._is_small:
            table_df, _ = split_by_bloom_filter(table_df, self._batch, self._keys[0])
        return _join(table_df, self._keys_of(self._batch), self._keys, "left_semi")

    def removed_from(self, table_df: DataFrame) -> DataFrame:
        """Return table rows whose key is not in the batch."""
        keys_df = self._keys_of(self._batch)
        if self._is_small:
            return _join(table_df, keys_df, self._keys, "left_anti")
        candidates_df, unmatched_df = split_by_bloom_filter(
            table_df, self._batch, self._keys[0]
        )
        return unmatched_df.union(
            _join(candidates_df, keys_df, self._keys, "left_anti")
        )

    def absent_from(self, table_df: DataFrame) -> DataFrame:
        """Return batch rows whose key is not in the table. The table's keys must be unique."""
        if self._is_small:
            existing_keys_df = self._keys_of(self.found_in(table_df))
        else:
            keys_df = table_df.select(*self._keys)
            existing_keys_df = broadcast_if_fits(keys_df, size_in_bytes(keys_df))
        return _join(self._batch, existing_keys_df, self._keys, "left_anti")

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return broadcast_if_fits(df.select(*self._keys), self._size)


def _count_up_to(value: Column, sorted_bounds: Sequence[int]) -> Column:
    """Count the ascending bounds that are less than or equal to ``value``, by binary search."""
    if not sorted_bounds:
        return lit(0).alias("count")
    # Serialize the list as one string so that it reaches the JVM in a single call, however long.
    bounds = split(lit(",".join(map(str, sorted_bounds))), ",").cast("array<bigint>")
    steps = lit([1 << bit for bit in reversed(range(len(sorted_bounds).bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return when(get(bounds, count + step - 1) <= value, count + step).otherwise(
            count
        )

    return aggregate(steps, lit(0), advance).alias("count")


def _total_bytes_sql(df: DataFrame) -> str:
    fixed_bytes = _SLOT_BYTES * (len(df.columns) + 1)
    size_exprs = [str(fixed_bytes)]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"nvl(octet_length(`{name}`), 0L)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(
                f"nvl(octet_length(string(`{name}`)), 0L) * {_BYTES_PER_PRINTED_BYTE}"
            )
    return f"nvl(sum({' + '.join(size_exprs)}), 0)"


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined_df = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined_df.drop(*aliases.values())


def _find_hot_keys(fact_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and number of salt buckets for each key too frequent for one task.

    Returns at most 2,000 rows regardless of data volume. The counts are estimates, which can
    affect partition balance but never the result of the join.
    """
    num_buckets = 4 * fact_df.sparkSession._jconf.numShufflePartitions()
    frequent_df = frequent_values(
        fact_df, xxhash64(*keys), max(1 / num_buckets, _MIN_HOT_SHARE)
    )
    return materialize(
        frequent_df.selectExpr(
            "value AS _hash", f"ceil(estimate / n * {num_buckets}) AS _ways"
        )
    )


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    hashed_df = df.withColumn("_hash", xxhash64(*keys))
    return (
        hashed_df.join(broadcast(hot_keys_df), "_hash", "left")
        .fillna({"_ways": 1})
        .drop("_hash")
    )

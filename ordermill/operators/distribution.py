"""Exact quantiles, summaries and histograms of numeric columns.

All statistics are built on ``value_counts``, so the input is scanned once and a heavily skewed
value costs no more than any other. Spark's exact ``percentile`` is avoided because it buffers
all distinct values in the memory of one task.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, zeroifnull

from ordermill.functions.numeric import EXACT_DECIMAL_TYPE, ratio, weighted_stddev
from ordermill.operators.reshape import constant_rows
from ordermill.runtime.scratch import materialize

#: The first pass uses logarithmic bins, as the bounds are unknown. 91,000 bins cover all doubles.
_LOG_BIN_SQL = "rint(signum(value) * log1p(abs(value)) * 64)"

#: Each later pass splits the bins containing a target position into this many equal-width bins.
_PARTS = 1024

#: Larger values have no fractional part, and are summed as doubles to avoid decimal overflow.
_MAX_EXACT = 1e16


@dataclass
class OrderStatistics:
    """The size of a series and its values at selected zero-based positions in ascending order."""

    n: int
    at: dict[int, float] = field(default_factory=dict)


class _ValueRange(NamedTuple):
    """``size`` consecutive values of a series, from ``low`` at position ``start`` to ``high``."""

    series: str
    low: float
    high: float
    start: int
    size: int


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Materialize the frequency (``weight``) of each ``value`` in each column (``series``)."""
    numeric_df = df.selectExpr(
        *by, *(f"double(`{name}`) AS `{name}`" for name in columns)
    )
    unpivoted_df = numeric_df.unpivot(list(by), list(columns), "series", "value")
    return materialize(
        unpivoted_df.groupBy(*by, "series", "value").agg(count("*").alias("weight"))
    )


def compute_order_statistics(
    counts_df: DataFrame, get_positions: Callable[[str, int], Iterable[int]]
) -> dict[str, OrderStatistics]:
    """Return the exact values at ``get_positions(series, n)`` for every non-empty series.

    Each pass over ``counts_df`` builds a histogram, and the next refines the bins containing a
    target position, until each such bin has a single value. Only the histograms are collected, and
    their size is bounded regardless of data volume. Monetary amounts take two passes.
    """
    counts_df = counts_df.filter("value IS NOT NULL AND NOT isnan(value)")
    first_pass = _collect_histograms(counts_df, "series", _LOG_BIN_SQL)
    statistics = {
        series: OrderStatistics(n=sum(size for _, _, size in bins))
        for series, bins in first_pass.items()
    }
    targets = {
        series: set(get_positions(series, statistics[series].n))
        for series in statistics
    }
    ranges = [
        value_range
        for series, bins in first_pass.items()
        for value_range in _bins_to_ranges(series, bins, 0)
    ]
    while ranges:
        unresolved = []
        for value_range in ranges:
            positions = [
                p
                for p in targets[value_range.series]
                if 0 <= p - value_range.start < value_range.size
            ]
            if value_range.low == value_range.high:
                statistics[value_range.series].at.update(
                    dict.fromkeys(positions, value_range.low)
                )
            elif positions:
                unresolved.append(value_range)
        ranges = _refine_ranges(counts_df, unresolved) if unresolved else []
    return statistics


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample stddev, min, max and linearly interpolated quartiles per column."""
    counts_df = value_counts(df, columns).filter("value IS NOT NULL")
    statistics = compute_order_statistics(
        counts_df,
        lambda _, n: [
            ((n - 1) * k + offset) // 4 for k in range(5) for offset in (0, 3)
        ],
    )
    summary_columns = ("min_value", "p25", "p50", "p75", "max_value")
    quartiles_df = constant_rows(
        df.sparkSession,
        {"series": "string", **dict.fromkeys(summary_columns, "double")},
        [
            (name, *(_quartile(statistics.get(name), k) for k in range(5)))
            for name in columns
        ],
    )
    decimal_sql = (
        f"CAST(if(abs(value) < {_MAX_EXACT}, value, 0) AS {EXACT_DECIMAL_TYPE})"
    )
    large_value_sql = f"if(abs(value) < {_MAX_EXACT}, 0, value)"
    moments_df = counts_df.groupBy("series").agg(
        F.sum("weight").alias("n"),
        expr(
            f"double(sum({decimal_sql} * weight)) + sum({large_value_sql} * weight) AS total"
        ),
        weighted_stddev("value", "weight").alias("std"),
    )
    return quartiles_df.join(moments_df, "series", "left").select(
        "series",
        zeroifnull("n").alias("n"),
        ratio("total", "n").alias("mean"),
        "std",
        *summary_columns,
    )


def histogram(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Return equal-width bins from each column's minimum to its maximum, including empty bins.

    Bins include their lower edge, and the last also includes its upper edge. The range of a
    constant column is padded by 0.5 on each side. Unlike ``width_bucket``, this compares values
    against exactly the edges that are reported.
    """
    counts_df = value_counts(df, list(bins)).filter("value IS NOT NULL")
    num_bins_df = constant_rows(
        df.sparkSession, {"series": "string", "bins": "int"}, bins.items()
    )
    padding = "if(min(value) = max(value), 0.5D, 0D)"
    bounds_df = counts_df.groupBy("series").agg(
        expr(f"min(value) - {padding} AS lo"), expr(f"max(value) + {padding} AS hi")
    )
    lower_edges = "transform(sequence(0, bins - 1), i -> i * ((hi - lo) / bins) + lo)"
    edges_df = bounds_df.join(broadcast(num_bins_df), "series").selectExpr(
        "series", "bins", f"array_append({lower_edges}, hi) AS edges"
    )
    bin_index = expr("size(filter(slice(edges, 2, bins - 1), edge -> edge <= value))")
    bin_counts_df = (
        counts_df.join(broadcast(edges_df), "series")
        .groupBy("series", bin_index.alias("bin"))
        .agg(F.sum("weight").alias("weight"))
    )
    all_bins_df = edges_df.selectExpr(
        "series", "edges", "explode(sequence(0, bins - 1)) AS bin"
    )
    return all_bins_df.join(
        broadcast(bin_counts_df), ["series", "bin"], "left"
    ).selectExpr(
        "series",
        "bin",
        "edges[bin] AS lower_edge",
        "edges[bin + 1] AS upper_edge",
        "nvl(weight, 0) AS weight",
    )


def _collect_histograms(counts_df: DataFrame, group_sql: str, bin_sql: str) -> dict:
    """Collect ``(min value, max value, count)`` for each non-empty bin, keyed by group."""
    binned_df = counts_df.selectExpr(
        f"{group_sql} AS group", f"{bin_sql} AS bin", "value", "weight"
    )
    bins = binned_df.filter("group IS NOT NULL").groupBy("group", "bin")
    histograms = defaultdict(list)
    for key, _, *bin_stats in bins.agg(
        F.min("value"), F.max("value"), F.sum("weight")
    ).collect():
        histograms[key].append(tuple(bin_stats))
    return histograms


def _bins_to_ranges(
    series: str, bins: list[tuple], start: int
) -> Iterable[_ValueRange]:
    for low, high, size in sorted(bins):
        yield _ValueRange(series, low, high, start, size)
        start += size


def _refine_ranges(
    counts_df: DataFrame, ranges: list[_ValueRange]
) -> list[_ValueRange]:
    """Subdivide each range. Its endpoints always fall in different bins, so refinement terminates."""
    cases = []
    for index, value_range in enumerate(ranges):
        low = f"double('{value_range.low!r}')"
        high = f"double('{value_range.high!r}')"
        bin_sql = f"floor((value - {low}) / ({high} - {low}) * {_PARTS})"
        cases.append(
            f"WHEN series = '{value_range.series}' AND value >= {low} AND value <= {high} "
            f"THEN struct({index} AS span_no, {bin_sql} AS part)"
        )
    binned_df = counts_df.withColumn("place", expr(f"CASE {' '.join(cases)} END"))
    return [
        subrange
        for index, bins in _collect_histograms(
            binned_df, "place.span_no", "place.part"
        ).items()
        for subrange in _bins_to_ranges(ranges[index].series, bins, ranges[index].start)
    ]


def _quartile(statistics: OrderStatistics | None, k: int) -> float | None:
    """Return quartile ``k`` (0 to 4), interpolating adjacent values in decimal arithmetic."""
    if statistics is None:
        return None
    position, remainder = divmod((statistics.n - 1) * k, 4)
    if not remainder:
        return statistics.at[position]
    lower, upper = (Decimal(repr(statistics.at[p])) for p in (position, position + 1))
    return float((lower * (4 - remainder) + upper * remainder) / 4)

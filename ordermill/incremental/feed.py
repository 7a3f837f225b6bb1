"""Split a feed backlog into increments for backfilling."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx


def split_into_increments(
    feed_df: DataFrame, num_increments: int
) -> dict[str, DataFrame]:
    """Split a feed into ascending ``row_no`` ranges of roughly equal size, keyed by name.

    Each name encodes its range, so it identifies the same rows if the backlog is split again.
    An empty feed yields no increments, and a very small one may yield fewer than requested.
    """
    quantiles = [i / num_increments for i in range(1, num_increments + 1)]
    min_row_no, split_points, max_row_no = feed_df.agg(
        F.min("row_no"), percentile_approx("row_no", quantiles, 100), F.max("row_no")
    ).first()
    if min_row_no is None:
        return {}
    bounds = sorted({min_row_no - 1, *split_points[:-1], max_row_no})
    return {
        f"rows {lower + 1} to {upper}": feed_df.filter(
            col("row_no").between(lower + 1, upper)
        )
        for lower, upper in pairwise(bounds)
    }

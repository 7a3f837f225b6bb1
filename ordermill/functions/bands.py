"""Bin numeric values into labelled bands."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def assign_band(column: str, upper_bounds: Mapping[str, float]) -> Column:
    """Return the first label whose upper bound is >= the value, or null if there is none.

    If several labels share a bound, only the first is used.
    """
    value = col(column)
    (label, bound), *remaining_bands = upper_bounds.items()
    band_expr = when(value <= bound, label)
    for label, bound in remaining_bands:
        band_expr = band_expr.when(value <= bound, label)
    return band_expr

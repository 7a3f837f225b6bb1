"""Window expressions for report tables.

Without ``within``, a window runs in a single task. This is intended for aggregates with one row per
day, month or label. For data that grows with order volume, see ``operators.ordering``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag

from ordermill.functions.numeric import (
    EXACT_DECIMAL_TYPE,
    as_double,
    checked_cast,
    growth_pct,
    percent,
)


def running_total(
    column: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> Column:
    """Return the exact cumulative sum up to and including the current row."""
    window = Window.partitionBy(*within).orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return as_double(_decimal_sum(column).over(window))


def growth_over_previous_row(
    column: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> Column:
    """Return percent change from the previous row, ignoring gaps; null if it is missing or 0."""
    return growth_pct(
        column, lag(column).over(Window.partitionBy(*within).orderBy(*order_by))
    )


def share_of_total(column: str, within: Sequence[str] = ()) -> Column:
    """Return the row's value as a percentage of the column's exact sum."""
    return percent(column, _decimal_sum(column).over(Window.partitionBy(*within)))


def previous_period(column: str, period: str, within: Sequence[str]) -> Column:
    """Return the value at exactly ``period - 1``, or null if that period has no row."""
    return F.max(column).over(
        Window.partitionBy(*within).orderBy(period).rangeBetween(-1, -1)
    )


def _decimal_sum(column: str) -> Column:
    return F.sum(expr(checked_cast(f"`{column}`", EXACT_DECIMAL_TYPE)))

"""Additive order totals and the measures derived from them.

Every reported sum, mean and rate is derived from a few additive totals. One scan at a fine grain
can therefore be rolled up into many coarser tables, and stored tables can be updated incrementally
by adding or subtracting the totals of new or corrected orders. Means are never averaged.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, zeroifnull

from ordermill.functions.numeric import (
    EXACT_DECIMAL_TYPE,
    as_double,
    checked_cast,
    exact_sum,
    percent,
    ratio,
    bigint_sum_sql,
)
from ordermill.plans.features import HIGH_RATING

#: SQL aggregate expressions over orders for the count totals.
_COUNT_EXPRS = {
    "order_rows": "count(*)",
    "order_ids": "count(order_id)",
    "unit_sum": bigint_sum_sql("quantity_sold"),
    # Review counts are unbounded. Summing them as doubles avoids overflow and is still exact.
    "review_sum": "sum(double(review_count))",
    "review_rows": "count(review_count)",
    "discounted_rows": "count_if(discount_percent > 0)",
    "high_rating_rows": f"count_if(rating >= {HIGH_RATING})",
}

#: Per-order SQL expressions for the totals computed with ``exact_sum``.
_AMOUNT_EXPRS = {
    "revenue_sum": "total_revenue",
    "price_sum": "price",
    "discount_sum": "discount_percent",
    "rating_sum": "rating",
    "list_value_sum": "price * quantity_sold",
    "lost_revenue_sum": "discount_amount * quantity_sold",
}


@dataclass(frozen=True)
class Measure:
    """A reported value computed by applying ``formula`` to the named totals."""

    formula: Callable[..., Column]
    totals: tuple[str, ...]
    kind: str = "double"

    def column(self) -> Column:
        """Return the expression that computes the unrounded measure from its totals."""
        return self.formula(*self.totals)


ORDERS = Measure(zeroifnull, ("order_rows",), "bigint")
ORDERS_WITH_ID = Measure(zeroifnull, ("order_ids",), "bigint")
UNITS = Measure(
    lambda units: expr(checked_cast(units, "bigint")), ("unit_sum",), "bigint"
)
REVENUE = Measure(as_double, ("revenue_sum",))
LIST_VALUE = Measure(as_double, ("list_value_sum",))
REVENUE_LOST = Measure(as_double, ("lost_revenue_sum",))
MEAN_REVENUE = Measure(ratio, ("revenue_sum", "order_rows"))
MEAN_PRICE = Measure(ratio, ("price_sum", "order_rows"))
MEAN_DISCOUNT = Measure(ratio, ("discount_sum", "order_rows"))
MEAN_RATING = Measure(ratio, ("rating_sum", "order_rows"))
MEAN_QUANTITY = Measure(ratio, ("unit_sum", "order_rows"))
MEAN_REVIEWS = Measure(ratio, ("review_sum", "review_rows"))
PCT_DISCOUNTED = Measure(percent, ("discounted_rows", "order_rows"))
PCT_HIGH_RATING = Measure(percent, ("high_rating_rows", "order_rows"))


def columns(measures: Mapping[str, Measure]) -> list[Column]:
    """Return unrounded measure expressions over totals, aliased to the given names."""
    return [measure.column().alias(name) for name, measure in measures.items()]


def get_total_names(measures: Iterable[Measure]) -> list[str]:
    """Return the distinct names of the totals required by the measures."""
    return list(dict.fromkeys(name for measure in measures for name in measure.totals))


def get_total_types(measures: Iterable[Measure]) -> dict[str, str]:
    """Return the storage data type of each total required by the measures."""
    dtypes = {
        **dict.fromkeys(_AMOUNT_EXPRS, EXACT_DECIMAL_TYPE),
        "unit_sum": "decimal(38,0)",
        "review_sum": "double",
    }
    return {name: dtypes.get(name, "bigint") for name in get_total_names(measures)}


def build_agg_exprs(measures: Iterable[Measure]) -> list[Column]:
    """Build the aggregate expressions that compute the measures' totals from orders."""
    return [
        (
            exact_sum(_AMOUNT_EXPRS[name])
            if name in _AMOUNT_EXPRS
            else expr(_COUNT_EXPRS[name])
        ).alias(name)
        for name in get_total_names(measures)
    ]


def build_rollup_exprs(measures: Iterable[Measure]) -> list[Column]:
    """Build the aggregate expressions that roll up the measures' totals from a finer grain."""
    return [expr(f"sum({name}) AS {name}") for name in get_total_names(measures)]


def aggregate_by(
    orders: DataFrame, keys: Sequence[str], measures: Iterable[Measure]
) -> DataFrame:
    """Group orders by ``keys`` and compute the measures' totals. Null keys are retained."""
    return orders.groupBy(*keys).agg(*build_agg_exprs(measures))


def aggregate_signed(
    changes: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate order changes by ``keys`` and ``sign``, negating totals where the sign is -1."""
    totals_by_sign = aggregate_by(changes, [*keys, "sign"], measures)
    return totals_by_sign.selectExpr(
        *keys, *(f"if(sign < 0, -{n}, {n}) AS {n}" for n in get_total_names(measures))
    )


def roll_up(
    totals_df: DataFrame, keys: Sequence[str], measures: Iterable[Measure]
) -> DataFrame:
    """Roll up totals to the coarser grain defined by ``keys``."""
    return totals_df.groupBy(*keys).agg(*build_rollup_exprs(measures))

"""The 18 feature columns derived from clean orders: calendar, pricing and segments."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, month, weekofyear, year

from ordermill.functions import dates
from ordermill.functions.bands import assign_band
from ordermill.functions.numeric import ratio, round_half_even
from ordermill.operators.distribution import compute_order_statistics, value_counts

# Fixed bands: each label maps to its inclusive upper bound.
DISCOUNT_BANDS = {
    "No discount": 0,
    "1-10%": 10,
    "11-20%": 20,
    "21-30%": 30,
    "30%+": 100,
}
RATING_BANDS = {
    "Poor (0-2)": 2,
    "Average (2-3)": 3,
    "Good (3-4)": 4,
    "Excellent (4-5)": 5,
}
VOLUME_BANDS = {
    "1 unit": 1,
    "2 units": 2,
    "3 units": 3,
    "4-5 units": 5,
    "6+ units": 100,
}

#: Price quintile labels, in ascending order.
PRICE_SEGMENTS = ("Very Low", "Low", "Medium", "High", "Very High")
#: The minimum rating that counts as high.
HIGH_RATING = 4.0
#: A reported net price is consistent if it is less than this many dollars from the expected one.
NET_PRICE_TOLERANCE = 0.05

#: The columns whose quantiles define segments.
QUANTILE_COLUMNS = ("price", "total_revenue")


@dataclass(frozen=True)
class SegmentEdges:
    """Upper bounds of the first four price quintiles, and the top-revenue threshold.

    Edges are observed values. They split the orders exactly as interpolated percentiles would,
    without the rounding error of interpolation. An empty input has no edges.
    """

    prices: Sequence[float] = ()
    top_revenue: float | None = None

    @classmethod
    def of(cls, orders: DataFrame) -> "SegmentEdges":
        """Compute exact edges over all the given orders."""
        return cls.from_counts(value_counts(orders, QUANTILE_COLUMNS))

    @classmethod
    def from_counts(cls, counts: DataFrame) -> "SegmentEdges":
        """Compute exact edges from the ``value_counts`` of one or both ``QUANTILE_COLUMNS``."""

        def get_edge_positions(series: str, n: int) -> list[int]:
            if series == "price":
                return [(n - 1) * k // 5 for k in range(1, 5)]
            return [(4 * (n - 1) + 4) // 5]

        edges = {
            series: [
                stats.at[position] for position in get_edge_positions(series, stats.n)
            ]
            for series, stats in compute_order_statistics(
                counts, get_edge_positions
            ).items()
        }
        return cls(tuple(edges.get("price", ())), *edges.get("total_revenue", ()))

    def price_segment(self) -> Column:
        """Return the ``price`` quintile. Equal prices share a quintile, so sizes may differ."""
        if not self.prices:
            return lit(None).cast("string")
        return assign_band(
            "price", dict(zip(PRICE_SEGMENTS, [*self.prices, math.inf], strict=True))
        )

    def is_top_revenue(self) -> Column:
        """Return whether ``total_revenue`` is at or above the 80th percentile."""
        return col("total_revenue") >= lit(self.top_revenue)


def enrich(orders: DataFrame, edges: SegmentEdges | None = None) -> DataFrame:
    """Add all derived columns to clean orders. If omitted, ``edges`` are computed from them."""
    return with_quantile_segments(
        with_fixed_segments(with_pricing(with_calendar(orders))), edges
    )


def with_periods(orders: DataFrame) -> DataFrame:
    """Add the ``year``, ``month``, ``month_name`` and ``quarter`` of ``order_date``."""
    order_date = col("order_date")
    return orders.withColumns(
        {
            "year": year(order_date),
            "month": month(order_date),
            "month_name": dates.month_name(order_date),
            "quarter": dates.quarter_name(order_date),
        }
    )


def with_calendar(orders: DataFrame) -> DataFrame:
    """Add all seven calendar columns. ``week`` is the ISO week, but ``year`` the calendar year."""
    order_date = col("order_date")
    return with_periods(orders).withColumns(
        {
            "week": weekofyear(order_date),
            "day_of_week": dates.day_name(order_date),
            "is_weekend": dates.is_weekend(order_date),
        }
    )


def with_pricing(orders: DataFrame) -> DataFrame:
    """Add per-unit revenue and discount, the net-to-list price ratio, and two pricing flags."""
    return orders.withColumns(
        {
            "revenue_per_unit": round_half_even(
                ratio("total_revenue", "quantity_sold")
            ),
            "discount_amount": round_half_even(expr("price * discount_percent / 100")),
            "has_discount": expr("discount_percent > 0"),
            "effective_margin": round_half_even(expr("1 - discount_percent / 100"), 4),
            "price_coherent": coalesce(
                net_price_gap() < NET_PRICE_TOLERANCE, lit(False)
            ),
        }
    )


def net_price_gap() -> Column:
    """Return the absolute difference between reported net price and list price less discount."""
    expected = round_half_even(expr("price * (1 - discount_percent / 100)"))
    return F.abs(expected - col("discounted_price"))


def with_fixed_segments(orders: DataFrame) -> DataFrame:
    """Add the discount, rating and volume bands. Orders of over 100 units have no volume band."""
    return orders.withColumns(
        {
            "discount_segment": assign_band("discount_percent", DISCOUNT_BANDS),
            "rating_segment": assign_band("rating", RATING_BANDS),
            "volume_segment": assign_band("quantity_sold", VOLUME_BANDS),
            "is_high_rating": col("rating") >= HIGH_RATING,
        }
    )


def with_quantile_segments(
    orders: DataFrame, edges: SegmentEdges | None = None
) -> DataFrame:
    """Add ``price_segment`` and ``is_top_revenue``.

    If ``edges`` are omitted, this eagerly scans the orders to compute them. They are embedded in
    the plan as literals, so downstream filters cannot change them.
    """
    edges = edges or SegmentEdges.of(orders)
    return orders.withColumns(
        {
            "price_segment": edges.price_segment(),
            "is_top_revenue": edges.is_top_revenue(),
        }
    )

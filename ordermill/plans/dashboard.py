"""Dashboard measures filtered by five slicers: year, quarter, category, region and payment.

An order must match one value of every slicer that is set. Null matches no value. Saved views are
joined to cells (pre-aggregated totals per combination of slicer values) rather than to orders, so
evaluating all of them takes one scan. Rounding is left to the presentation layer.

All functions take clean orders with the period and pricing features.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    grouping_id,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    xxhash64,
)

from ordermill import schema
from ordermill.functions import dates
from ordermill.functions.numeric import as_double, change_pct, exact_sum, percent
from ordermill.operators import windows
from ordermill.operators.joins import attach, fits_broadcast, size_in_bytes
from ordermill.operators.reshape import union_all
from ordermill.plans import cleaning, features, totals
from ordermill.runtime.scratch import materialize

#: Maps each slicer's order column to the saved view column that lists its selected values.
SLICERS = {
    "year": "pick_years",
    "quarter": "pick_quarters",
    "product_category": "pick_categories",
    "customer_region": "pick_regions",
    "payment_method": "pick_payments",
}

MEASURES = {
    "total_revenue": totals.REVENUE,
    "total_orders": totals.ORDERS,
    "total_units": totals.UNITS,
    "avg_order_value": totals.MEAN_REVENUE,
    "avg_rating": totals.MEAN_RATING,
    "avg_discount": totals.MEAN_DISCOUNT,
    "pct_discounted": totals.PCT_DISCOUNTED,
    "revenue_lost": totals.REVENUE_LOST,
    "pct_high_rating": totals.PCT_HIGH_RATING,
}

#: The levels of the drill-down tree, from the top.
DRILL_PATH = ("product_category", "customer_region", "product_id")

_NODE_MEASURES = {"revenue": totals.REVENUE, "order_count": totals.ORDERS}
_SCATTER_COLUMNS = ("row_no", "order_id", "discount_percent", "total_revenue")

#: Target maximum number of (view, cell) pairs per task when aggregating the drill-down tree.
_PAIRS_PER_TASK = 3_000_000

Selection = Mapping[str, Sequence | None]


def slice_orders(orders: DataFrame, selection: Selection) -> DataFrame:
    """Filter orders by a selection, such as ``{"year": [2023], "quarter": ["Q3", "Q4"]}``."""
    return orders.filter(_is_selected(selection))


def slice_raw_orders(raw: DataFrame, selection: Selection) -> DataFrame:
    """Clean, filter and enrich raw orders, shuffling full rows only for the selected slice.

    Deduplication and the segment edges depend on all rows. Both are computed from a single pass
    over a narrow projection.
    """
    cleaned = features.with_periods(cleaning.clean_orders(raw)).withColumn(
        "wanted", _is_selected(selection)
    )
    projected = materialize(
        cleaned.select("row_no", "wanted", *features.QUANTILE_COLUMNS)
    )
    # Coarse filters on the raw strings can be pushed down to the scan, before parsing or trimming.
    for slicer, column in {
        "year": "order_date",
        **{name: name for name in schema.LABEL_COLUMNS},
    }.items():
        if values := selection.get(slicer):
            raw = raw.filter(
                reduce(or_, (col(column).contains(str(value)) for value in values))
            )
    valid = features.with_periods(cleaning.filter_valid_rows(cleaning.validate(raw)))
    deduplicated = slice_orders(valid, selection).join(
        projected.filter("wanted"), "row_no", "left_semi"
    )
    return features.enrich(deduplicated, features.SegmentEdges.of(projected))


def measures(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the nine order measures, overall or grouped by the ``by`` columns."""
    return totals.aggregate_by(orders, by, MEASURES.values()).select(
        *by, *totals.columns(MEASURES)
    )


def measures_per_view(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the nine order measures per saved view, including views that match no orders."""
    cells = totals.aggregate_by(orders, list(SLICERS), MEASURES.values())
    view_totals = totals.roll_up(
        _join_views_to_cells(views, cells, SLICERS), ["view_id"], MEASURES.values()
    )
    per_view = views.select("view_id").join(view_totals, "view_id", "left")
    return per_view.select("view_id", *totals.columns(MEASURES))


def build_measure_cube(orders: DataFrame) -> DataFrame:
    """Compute the nine order measures for every combination of slicer values, with all subtotals.

    ``rolled_up`` is a bitmask of the slicers that a row aggregates over, from 16 for the year to 1
    for the payment method. The 32-fold expansion is applied to pre-aggregated cells, not to orders.
    """
    cells = totals.aggregate_by(orders, list(SLICERS), MEASURES.values())
    cube = cells.cube(*SLICERS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *totals.build_rollup_exprs(MEASURES.values()),
    )
    return cube.select("rolled_up", *SLICERS, *totals.columns(MEASURES))


def revenue_year_over_year(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Compute year-over-year revenue change per view for each month and full year (month 0).

    The year slicer filters the output rows but not the prior-year lookup.
    """
    view_cells = _join_views_to_cells(
        views, _aggregate_monthly_cells(orders), SLICERS.keys() - {"year"}
    )
    periods = _aggregate_view_months(
        view_cells.withColumn("month", expr("explode(array(month, 0))")), ["year"]
    )
    prior = windows.previous_period("revenue", "year", within=["view_id", "month"])
    return _compare_to_prior_period(
        periods.withColumn("prior_revenue", prior), "yoy_pct"
    )


def revenue_month_over_month(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Compute month-over-month revenue change per view and year. January has no prior month.

    This intentionally differs from the monthly mart's growth, which spans gaps and year boundaries.
    """
    months = _aggregate_view_months(
        _join_views_to_cells(views, _aggregate_monthly_cells(orders), SLICERS)
    )
    prior = windows.previous_period("revenue", "month", within=["view_id", "year"])
    return _compare_to_prior_period(
        months.withColumn("prior_revenue", prior), "mom_pct"
    )


def cumulative_revenue(orders: DataFrame, views: DataFrame) -> DataFrame:
    """For each view and month, sum year-to-date revenue across that year and all earlier years.

    Year and month are bounded separately, so March 2023 excludes April to December 2022; the
    monthly mart has the true running total. The calendar slicers only filter the output rows.
    """
    view_cells = _join_views_to_cells(
        views, _aggregate_monthly_cells(orders), schema.LABEL_COLUMNS
    )
    months = _aggregate_view_months(view_cells, ["year", "quarter"]).withColumnRenamed(
        "month", "sold_in"
    )
    year_to_date = (
        months.withColumn("month", expr("explode(sequence(sold_in, 12))"))
        .groupBy("view_id", "year", "month")
        .agg(
            expr("sum(revenue_sum) AS revenue_sum"),
            expr("max(revenue) FILTER (WHERE sold_in = month) AS revenue"),
            expr("bool_or(is_shown AND sold_in = month) AS is_shown"),
        )
    )
    cumulative = windows.running_total(
        "revenue_sum", ["year"], within=["view_id", "month"]
    )
    return (
        year_to_date.withColumn("cumulative_revenue", cumulative)
        .filter("is_shown")
        .select("view_id", "year", "month", "revenue", "cumulative_revenue")
    )


def compute_revenue_share(category_mart: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the revenue share of each view's selected categories. Other slicers are ignored."""
    categories = materialize(category_mart.select("product_category", "total_revenue"))
    revenue = as_double(exact_sum("total_revenue"))
    view_categories = views.selectExpr(
        "view_id",
        f"{_is_unset('product_category')} AS takes_all",
        "explode_outer(array_distinct(pick_categories)) AS product_category",
    )
    view_revenue = (
        view_categories.join(categories, "product_category", "left")
        .groupBy("view_id", "takes_all")
        .agg(revenue.alias("picked_revenue"))
        .withColumn("all_revenue", categories.agg(revenue).scalar())
    )
    return view_revenue.selectExpr(
        "view_id",
        "if(takes_all, all_revenue, picked_revenue) AS selected_revenue",
        "all_revenue",
    ).withColumn("share_pct", percent("selected_revenue", "all_revenue"))


def charts_per_view(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the bars of the eight dashboard charts per saved view. Also requires the segments.

    Null labels get their own bar, so each chart adds up to its view's totals.
    """
    metrics = {
        name: MEASURES[name]
        for name in ("total_orders", "total_revenue", "avg_order_value", "avg_rating")
    }
    segments = ["discount_segment", "rating_segment", "price_segment"]
    labels = {
        "category": col("product_category"),
        "region": col("customer_region"),
        "payment": col("payment_method"),
        "month": dates.month_label("year", "month"),
        "quarter": dates.quarter_label("year", "quarter"),
        **{name: col(name) for name in segments},
    }
    exploded_labels = explode(
        map_from_arrays(lit(list(labels)), array(*labels.values()))
    )
    cells = totals.aggregate_by(
        orders, [*SLICERS, "month", *segments], metrics.values()
    )
    chart_cells = cells.select("*", exploded_labels.alias("chart", "label"))
    bars = totals.roll_up(chart_cells, [*SLICERS, "chart", "label"], metrics.values())
    keys = ["view_id", "chart", "label"]
    view_bars = totals.roll_up(
        _join_views_to_cells(views, bars, SLICERS), keys, metrics.values()
    )
    return view_bars.select(*keys, *totals.columns(metrics))


def revenue_decomposition(orders: DataFrame) -> DataFrame:
    """Build the drill-down tree: the total at ``depth`` 0, then category, region and product.

    Null regions and products get their own nodes.
    """
    return _build_drill_tree(
        totals.aggregate_by(orders, DRILL_PATH, _NODE_MEASURES.values()), within=[]
    )


def revenue_decomposition_per_view(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Build the drill-down tree for each saved view. A view without orders has no nodes.

    Spark cannot predict the join's fan-out when sizing tasks, so the partition count is derived
    from cells times views. Partitioning by the drill path keeps each leaf's cells in one task.
    """
    cells = materialize(
        totals.aggregate_by(orders, [*SLICERS, "product_id"], _NODE_MEASURES.values())
    )
    min_partitions = math.ceil(cells.count() * views.count() / _PAIRS_PER_TASK)
    num_partitions = max(
        min_partitions, orders.sparkSession.sparkContext.defaultParallelism
    )
    view_cells = _join_views_to_cells(
        views, cells.repartition(num_partitions, *DRILL_PATH), SLICERS
    )
    return _build_drill_tree(
        totals.roll_up(view_cells, ["view_id", *DRILL_PATH], _NODE_MEASURES.values()),
        within=["view_id"],
    )


def sample_scatter_points(
    orders: DataFrame, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Sample orders uniformly for plotting by taking the lowest hashes of ``row_no``.

    Unlike ``DataFrame.sample``, this gives an exact size and does not depend on the partitioning.
    """
    return (
        orders.orderBy(*_sample_sort_keys(seed)).limit(size).select(*_SCATTER_COLUMNS)
    )


def scatter_sample_per_view(
    orders: DataFrame, views: DataFrame, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Sample orders for each saved view, as in ``sample_scatter_points``.

    A view's lowest hashes are among the lowest of each combination of slicer values, so only
    those candidates are joined to the views.
    """

    def sample_per_group(df: DataFrame, keys: Iterable[str]) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(*_sample_sort_keys(seed))
        )
        return df.withColumn("place", rank).filter(col("place") <= size).drop("place")

    candidates = sample_per_group(orders.select(*SLICERS, *_SCATTER_COLUMNS), SLICERS)
    return sample_per_group(
        _join_views_to_cells(views, candidates, SLICERS), ["view_id"]
    ).select("view_id", *_SCATTER_COLUMNS)


def _sample_sort_keys(seed: int) -> list[Column]:
    return [xxhash64("row_no", lit(seed)), col("row_no")]


def _build_drill_tree(products: DataFrame, within: list[str]) -> DataFrame:
    """Build all tree nodes by rolling up the leaf totals.

    Parent totals come from a join rather than a window to avoid skew: a single parent can contain
    most of the catalogue.
    """
    products = materialize(products)
    branch_keys = [*within, *DRILL_PATH[:-1]]
    levels = [[*within, *DRILL_PATH[:depth]] for depth in range(len(DRILL_PATH))]
    branches = materialize(
        totals.roll_up(products, branch_keys, _NODE_MEASURES.values())
        .groupingSets(levels, *branch_keys)
        .agg(
            expr(
                "2 - int(grouping(product_category) + grouping(customer_region)) AS depth"
            ),
            *totals.build_rollup_exprs(_NODE_MEASURES.values()),
        )
    )
    parents = branches.selectExpr(
        *within,
        "depth + 1 AS depth",
        "product_category AS parent_category",
        "customer_region AS parent_region",
        "revenue_sum AS parent_revenue",
    )
    children = union_all([branches, products.withColumn("depth", lit(3))]).selectExpr(
        "*",
        "if(depth > 1, product_category, NULL) AS parent_category",
        "if(depth > 2, customer_region, NULL) AS parent_region",
    )
    join_keys = [*within, "depth", "parent_category", "parent_region"]
    share = percent("revenue_sum", "parent_revenue").alias("pct_of_parent")
    tree = attach(children, parents, join_keys, "product_id")
    return tree.select(
        *within, "depth", *DRILL_PATH, *totals.columns(_NODE_MEASURES), share
    )


def _is_selected(selection: Selection) -> Column:
    unknown = selection.keys() - SLICERS.keys()
    if unknown:
        raise ValueError(
            f"no such slicers: {sorted(unknown)}; there are {list(SLICERS)}"
        )
    conditions = (
        col(column).isin(*values) for column, values in selection.items() if values
    )
    return reduce(and_, conditions, lit(True))


def _is_unset(slicer: str) -> str:
    return f"nvl(array_size({SLICERS[slicer]}), 0) = 0"


def _slicer_condition(slicers: Iterable[str]) -> str:
    """Return a SQL predicate that checks a row against the given slicers of its view."""
    conditions = [
        f"({_is_unset(slicer)} OR array_contains({SLICERS[slicer]}, {slicer})) IS TRUE"
        for slicer in sorted(slicers)
    ]
    return " AND ".join(conditions) or "true"


def _join_views_to_cells(
    views: DataFrame, cells: DataFrame, slicers: Iterable[str]
) -> DataFrame:
    """Join each view to the cells that match it on the given slicers.

    Quarter is the only slicer with a fixed set of values, so it can be exploded for every view
    and used as the join key. If the views are too large to broadcast, the join is salted.
    """
    spark = views.sparkSession
    view_quarters = views.withColumn("quarter", explode(lit(list(dates.QUARTER_NAMES))))
    if fits_broadcast(spark, size_in_bytes(view_quarters)):
        return cells.join(broadcast(view_quarters), "quarter").filter(
            _slicer_condition(slicers)
        )
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted_cells = cells.withColumn("lot", pmod(F.hash("*"), lit(num_salts)))
    replicated_views = view_quarters.withColumn(
        "lot", expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    return salted_cells.join(replicated_views, ["quarter", "lot"]).filter(
        _slicer_condition(slicers)
    )


def _aggregate_monthly_cells(orders: DataFrame) -> DataFrame:
    return totals.aggregate_by(orders, [*SLICERS, "month"], [totals.REVENUE])


def _aggregate_view_months(
    view_cells: DataFrame, display_slicers: Iterable[str] = ()
) -> DataFrame:
    """Sum revenue per view and month. ``is_shown`` flags months that match ``display_slicers``."""
    months = view_cells.groupBy("view_id", "year", "month").agg(
        *totals.build_rollup_exprs([totals.REVENUE]),
        expr(f"bool_or({_slicer_condition(display_slicers)}) AS is_shown"),
    )
    return months.withColumn("revenue", totals.REVENUE.column())


def _compare_to_prior_period(months: DataFrame, name: str) -> DataFrame:
    change = change_pct("revenue", "prior_revenue").alias(name)
    visible_months = months.filter("is_shown")
    return visible_months.select(
        "view_id", "year", "month", "revenue", "prior_revenue", change
    )

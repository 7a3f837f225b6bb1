"""Warehouse aggregate tables: two intermediate tables and twelve marts.

Each table is declared once by its keys and columns. The same definition builds it from orders, from
shared totals during a load, and from stored totals during incremental updates.

Doubles are rounded to two decimal places. Running totals, growth and shares use the rounded
revenue, so that consumers can verify them against the table. Orders with a null key are excluded.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count_distinct,
    date_add,
    date_sub,
    desc,
    weekday,
    weekofyear,
    year,
)

from ordermill import schema
from ordermill.functions.numeric import round_half_even
from ordermill.operators import windows
from ordermill.operators.ordering import top_k
from ordermill.plans import totals
from ordermill.plans.features import SegmentEdges
from ordermill.plans.totals import Measure
from ordermill.runtime.scratch import materialize
from ordermill.sources.warehouse import Table

#: Measure definitions by mart column name. Means are per order, not weighted by quantity.
MEASURES = {
    "total_revenue": totals.REVENUE,
    "total_units": totals.UNITS,
    "total_units_sold": totals.UNITS,
    "total_orders": totals.ORDERS,
    "nb_orders": totals.ORDERS_WITH_ID,
    "avg_order_val": totals.MEAN_REVENUE,
    "avg_order_value": totals.MEAN_REVENUE,
    "avg_price": totals.MEAN_PRICE,
    "avg_discount": totals.MEAN_DISCOUNT,
    "avg_discount_pct": totals.MEAN_DISCOUNT,
    "avg_rating": totals.MEAN_RATING,
    "avg_quantity": totals.MEAN_QUANTITY,
    "avg_review_count": totals.MEAN_REVIEWS,
    "pct_orders_discounted": totals.PCT_DISCOUNTED,
}

#: Window expressions that compare revenue across rows, built from the mart's keys.
WINDOW_MEASURES = {
    "revenue_share_pct": lambda keys: windows.share_of_total("total_revenue"),
    "revenue_cumsum": lambda keys: windows.running_total("total_revenue", keys),
    "mom_growth_pct": lambda keys: windows.growth_over_previous_row(
        "total_revenue", keys
    ),
    "qoq_growth_pct": lambda keys: windows.growth_over_previous_row(
        "total_revenue", keys
    ),
}

TOP_PRODUCT_COUNT = 100


@dataclass(frozen=True)
class Mart:
    """An aggregate table with one row per key.

    Rows are sorted by ``sort_first``, then by the keys. Set ``sort_first`` to None to skip sorting.
    """

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    comparisons: tuple[str, ...] = ()
    sort_first: tuple[str, ...] | None = ()

    @property
    def figures(self) -> list[Measure]:
        """The definitions of this mart's measures."""
        return [MEASURES[name] for name in self.measures]

    @cached_property
    def table(self) -> Table:
        """The warehouse table definition: name, schema and sort order."""
        columns = {
            **schema.get_column_types(*self.keys),
            **_typed_measures(*self.measures),
            **dict.fromkeys(self.comparisons, "double"),
        }
        sort_keys = () if self.sort_first is None else self.sort_first + self.keys
        return Table(self.name, columns, order_by=sort_keys)

    def build(self, orders: DataFrame) -> DataFrame:
        """Build the sorted mart from orders that contain its key columns."""
        return self.table.in_order(
            self.finish(totals.aggregate_by(orders, self.keys, self.figures))
        )

    def from_totals(self, totals_df: DataFrame) -> DataFrame:
        """Build the mart by rolling up totals from the same or a finer grain."""
        return self.finish(totals.roll_up(totals_df, self.keys, self.figures))

    def finish(self, totals_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Build the mart from one row of totals per key, passing through the ``keep`` columns."""
        df = totals_df.filter(" AND ".join(f"{key} IS NOT NULL" for key in self.keys))
        df = df.select(*self.keys, *map(measure, self.measures), *keep)
        return df.withColumns(
            {
                name: round_half_even(WINDOW_MEASURES[name](self.keys))
                for name in self.comparisons
            }
        )


def measure(name: str) -> Column:
    """Return the expression that computes a mart column from totals, rounding doubles."""
    measure_def = MEASURES[name]
    expr = measure_def.column()
    return (round_half_even(expr) if measure_def.kind == "double" else expr).alias(name)


def _typed_measures(*names: str) -> schema.Columns:
    return {name: MEASURES[name].kind for name in names}


_AVG_MEASURES = ("avg_price", "avg_discount", "avg_rating")
_REVENUE_DESC = ("-total_revenue",)

BY_PRODUCT = Mart(
    "int_orders_by_product",
    keys=("product_id", "product_category"),
    measures=(
        "total_revenue",
        "total_units",
        "nb_orders",
        *_AVG_MEASURES,
        "avg_review_count",
    ),
    sort_first=None,
)
DAILY_SALES = Mart(
    "int_daily_sales",
    keys=("order_date",),
    measures=("nb_orders", "total_revenue", "total_units", *_AVG_MEASURES),
    comparisons=("revenue_cumsum",),
)
CATEGORY = Mart(
    "mart_category",
    keys=("product_category",),
    measures=(
        "total_revenue",
        "total_units",
        "nb_orders",
        *_AVG_MEASURES,
        "avg_review_count",
    ),
    comparisons=("revenue_share_pct",),
    sort_first=_REVENUE_DESC,
)
REGION = Mart(
    "mart_region",
    keys=("customer_region",),
    measures=("total_revenue", "total_units", "nb_orders", *_AVG_MEASURES),
    comparisons=("revenue_share_pct",),
    sort_first=_REVENUE_DESC,
)
PAYMENT = Mart(
    "mart_payment",
    keys=("payment_method",),
    measures=("total_revenue", "nb_orders", "total_units", "avg_order_val"),
    comparisons=("revenue_share_pct",),
    sort_first=_REVENUE_DESC,
)
MONTHLY_TREND = Mart(
    "mart_monthly_trend",
    keys=("year", "month", "month_name", "quarter"),
    measures=("total_revenue", "nb_orders", "total_units", *_AVG_MEASURES),
    comparisons=("revenue_cumsum", "mom_growth_pct"),
)
QUARTERLY = Mart(
    "mart_quarterly",
    keys=("year", "quarter"),
    measures=("total_revenue", "nb_orders", "total_units", "avg_rating"),
    comparisons=("qoq_growth_pct",),
)
CATEGORY_REGION = Mart(
    "mart_category_region",
    keys=("product_category", "customer_region"),
    measures=("total_revenue", "nb_orders", "avg_rating"),
    sort_first=_REVENUE_DESC,
)
DISCOUNT_ANALYSIS = Mart(
    "mart_discount_analysis",
    keys=("discount_segment",),
    measures=(
        "total_revenue",
        "nb_orders",
        "avg_rating",
        "avg_quantity",
        "total_units",
    ),
)
RATING_ANALYSIS = Mart(
    "mart_rating_analysis",
    keys=("rating_segment",),
    measures=(
        "total_revenue",
        "nb_orders",
        "avg_review_count",
        "avg_price",
        "avg_discount",
    ),
)
PRICE_SEGMENT = Mart(
    "mart_price_segment",
    keys=("price_segment",),
    measures=(
        "total_revenue",
        "nb_orders",
        "avg_rating",
        "avg_discount",
        "total_units",
    ),
)
CATEGORY_MONTHLY = Mart(
    "mart_category_monthly",
    keys=("product_category", "year", "month", "month_name"),
    measures=("total_revenue", "nb_orders"),
)

#: Marts that can share a scan. Each group's combined key cardinality is low enough for partial
#: aggregation to reduce each task's orders to a few thousand rows.
MART_GROUPS = (
    (DAILY_SALES,),
    (
        CATEGORY,
        REGION,
        PAYMENT,
        MONTHLY_TREND,
        QUARTERLY,
        CATEGORY_REGION,
        CATEGORY_MONTHLY,
    ),
    (DISCOUNT_ANALYSIS, RATING_ANALYSIS, PRICE_SEGMENT),
)

#: The twelve tables that group all orders by key.
MARTS = (BY_PRODUCT, *(mart for group in MART_GROUPS for mart in group))

_KPI_MEASURE_NAMES = (
    "total_revenue",
    "total_orders",
    "total_units_sold",
    "avg_order_value",
    "avg_price",
    "avg_discount_pct",
    "avg_rating",
    "pct_orders_discounted",
)
_KPI_MEASURE_DEFS = [MEASURES[name] for name in _KPI_MEASURE_NAMES]

KPIS = Table(
    "mart_kpis",
    {
        **_typed_measures(*_KPI_MEASURE_NAMES),
        "max_order_revenue": "double",
        "unique_products": "bigint",
        "unique_categories": "bigint",
    },
)
TOP_PRODUCTS = Table(
    "mart_top_products",
    {
        **schema.get_column_types(*BY_PRODUCT.keys),
        **_typed_measures("total_revenue", "nb_orders", "total_units"),
        **_typed_measures(
            "avg_price", "avg_rating", "avg_review_count", "avg_discount"
        ),
        "rank": "int",
    },
    order_by=("rank",),
)


def compute_shared_totals(orders: DataFrame, marts: tuple[Mart, ...]) -> DataFrame:
    """Aggregate orders to the coarsest grain from which all the given marts can be built."""
    keys = dict.fromkeys(key for mart in marts for key in mart.keys)
    return totals.aggregate_by(
        orders,
        list(keys),
        (measure_def for mart in marts for measure_def in mart.figures),
    )


def build_price_segments(orders: DataFrame) -> DataFrame:
    """Build ``PRICE_SEGMENT`` from unsegmented orders in a single scan.

    Totals per price are used to compute the quintile edges, then bucketed and rolled up.
    """
    price_totals = materialize(
        totals.aggregate_by(orders, ["price"], PRICE_SEGMENT.figures)
    )
    counts = price_totals.selectExpr(
        "'price' AS series", "price AS value", "order_rows AS weight"
    )
    segmented = price_totals.withColumn(
        "price_segment", SegmentEdges.from_counts(counts).price_segment()
    )
    return PRICE_SEGMENT.from_totals(segmented)


def build_weekly_trend(orders: DataFrame) -> DataFrame:
    """Aggregate sales per ISO week, sorted by date. A week belongs to the year of its Thursday."""
    measure_names = ("total_revenue", "nb_orders", "total_units")
    week_start = date_sub("order_date", weekday("order_date"))
    weekly_sales = _aggregate_measures(
        orders.withColumn("week_start", week_start), "week_start", measure_names
    )
    growth = windows.growth_over_previous_row("total_revenue", ["week_start"])
    return weekly_sales.select(
        year(date_add("week_start", 3)).alias("iso_year"),
        weekofyear("week_start").alias("week"),
        "*",
        round_half_even(growth).alias("wow_growth_pct"),
    ).orderBy("week_start")


def build_volume_segments(orders: DataFrame) -> DataFrame:
    """Aggregate sales per volume segment. Orders above the top segment are grouped under null."""
    measure_names = ("total_revenue", "nb_orders", "total_units", "avg_discount")
    return _aggregate_measures(orders, "volume_segment", measure_names).orderBy(
        asc_nulls_last("volume_segment")
    )


def _aggregate_measures(
    orders: DataFrame, key: str, measure_names: tuple[str, ...]
) -> DataFrame:
    totals_df = totals.aggregate_by(
        orders, [key], [MEASURES[name] for name in measure_names]
    )
    return totals_df.select(key, *map(measure, measure_names))


def compute_product_totals(orders: DataFrame) -> DataFrame:
    """Compute totals per product and category, shared by ``BY_PRODUCT`` and ``build_kpis``."""
    return orders.groupBy(*BY_PRODUCT.keys).agg(
        *totals.build_agg_exprs([*BY_PRODUCT.figures, *_KPI_MEASURE_DEFS]),
        F.max("total_revenue").alias("max_revenue"),
    )


def build_kpis(product_totals: DataFrame) -> DataFrame:
    """Build the single KPI row from ``compute_product_totals``. Distinct counts are exact."""
    grand_totals = product_totals.agg(
        *totals.build_rollup_exprs(_KPI_MEASURE_DEFS),
        round_half_even(F.max("max_revenue")).alias("max_order_revenue"),
        count_distinct("product_id").alias("unique_products"),
        count_distinct("product_category").alias("unique_categories"),
    )
    return grand_totals.select(
        *(measure(name) if name in MEASURES else name for name in KPIS.columns)
    )


def rank_top_products(
    product_mart: DataFrame, count: int = TOP_PRODUCT_COUNT
) -> DataFrame:
    """Rank the top ``count`` rows of ``BY_PRODUCT`` by revenue, breaking ties by ascending key."""
    return top_k(product_mart, [desc("total_revenue"), *BY_PRODUCT.keys], count)

"""Exploratory analysis of clean orders: summary statistics and chart data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from ordermill import schema
from ordermill.functions import dates
from ordermill.functions.numeric import as_double, change_pct, round_half_even
from ordermill.functions.text import format_millions
from ordermill.operators import distribution, windows
from ordermill.plans import totals
from ordermill.runtime.scratch import materialize

SUMMARY_COLUMNS = (
    "price",
    "discount_percent",
    "quantity_sold",
    "total_revenue",
    "rating",
)
HISTOGRAM_BINS = {"rating": 20, "price": 30}

#: Columns that can still be null after cleaning, keyed by the alias of their null count.
_NULL_COUNT_COLUMNS = {
    "null_order_ids": "order_id",
    "null_product_ids": "product_id",
    "null_regions": "customer_region",
    "null_payments": "payment_method",
    "null_review_counts": "review_count",
    "null_discounted_prices": "discounted_price",
    "null_volume_segments": "volume_segment",
}


def overview(orders: DataFrame) -> DataFrame:
    """Summarize row count, date range, sorted labels and null counts in one row.

    Requires the fixed segments.
    """
    group_stats = orders.groupBy("product_category", "customer_region").agg(
        count("*").alias("orders"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        *(
            expr(f"count_if({column} IS NULL) AS {alias}")
            for alias, column in _NULL_COUNT_COLUMNS.items()
        ),
    )
    return group_stats.selectExpr(
        "nvl(sum(orders), 0) AS row_count",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
        "sort_array(collect_set(product_category)) AS categories",
        "sort_array(collect_set(customer_region)) AS regions",
        *(f"nvl(sum({alias}), 0) AS {alias}" for alias in _NULL_COUNT_COLUMNS),
    )


def describe(orders: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS) -> DataFrame:
    """Compute count, mean, spread and exact quartiles per column, rounded to two decimals."""
    summary = distribution.describe(orders, columns)
    _, _, *statistics = summary.columns
    return summary.select(
        col("series").alias("column_name"),
        "n",
        *(round_half_even(col(name)).alias(name) for name in statistics),
    )


def histograms(orders: DataFrame) -> DataFrame:
    """Compute equal-width histograms of rating and price."""
    return distribution.histogram(orders, HISTOGRAM_BINS).withColumnsRenamed(
        {"series": "column_name", "weight": "order_count"}
    )


def discount_impact(orders: DataFrame) -> DataFrame:
    """Compute mean order value and quantity per discount band. Requires the fixed segments."""
    metrics = {
        "order_count": totals.ORDERS,
        "mean_revenue": totals.MEAN_REVENUE,
        "mean_quantity": totals.MEAN_QUANTITY,
    }
    bands = totals.aggregate_by(orders, ["discount_segment"], metrics.values())
    return bands.select("discount_segment", *totals.columns(metrics))


def revenue_charts(orders: DataFrame) -> DataFrame:
    """Compute bars, sort order and captions for the seven revenue charts. Requires all features."""
    labels = {
        "category": col("product_category"),
        "region": col("customer_region"),
        "payment": col("payment_method"),
        "month": dates.month_label("year", "month"),
        "quarter": dates.quarter_label("year", "quarter"),
        "rating_segment": col("rating_segment"),
        "price_segment": col("price_segment"),
    }
    grains = [
        schema.LABEL_COLUMNS,
        ("year", "month", "quarter", "rating_segment", "price_segment"),
    ]
    cells = orders.groupingSets(grains, *grains[0], *grains[1]).agg(
        *totals.build_agg_exprs([totals.REVENUE])
    )
    labelled = cells.select(
        "revenue_sum", *(label.alias(name) for name, label in labels.items())
    )
    unpivoted = labelled.unpivot("revenue_sum", list(labels), "chart", "label")
    bars = totals.roll_up(
        unpivoted.filter("label IS NOT NULL"), ["chart", "label"], [totals.REVENUE]
    )

    revenue_sort_key = expr("""
        CASE WHEN chart IN ('category', 'payment') THEN -revenue_sum
             WHEN chart = 'region' THEN revenue_sum
        END
        """)
    position = row_number().over(
        Window.partitionBy("chart").orderBy(revenue_sort_key, "label")
    )
    share = round_half_even(windows.share_of_total("revenue_sum", within=["chart"]), 1)
    revenue = totals.REVENUE.column()
    return bars.select(
        "chart",
        "label",
        position.alias("sort_order"),
        revenue.alias("revenue"),
        format_millions(revenue).alias("caption"),
        when(expr("chart = 'payment'"), share).alias("share_pct"),
    )


def category_region_matrix(orders: DataFrame) -> DataFrame:
    """Return one row per cell of the revenue heat map, with its coordinates. Empty cells are 0."""
    keys = ["product_category", "customer_region"]
    cell_totals = materialize(
        totals.aggregate_by(
            orders.filter("customer_region IS NOT NULL"), keys, [totals.REVENUE]
        )
    )

    def build_axis(label_column: str, index_column: str) -> DataFrame:
        position = row_number().over(Window.orderBy(label_column))
        return (
            cell_totals.select(label_column)
            .distinct()
            .withColumn(index_column, position)
        )

    row_axis = build_axis("product_category", "row_index")
    column_axis = build_axis("customer_region", "column_index")
    width = column_axis.agg(F.max("column_index")).scalar()
    cells = row_axis.withColumn("column_index", explode(sequence(lit(1), width)))
    revenue = zeroifnull(totals.REVENUE.column())
    return (
        cells.join(column_axis, "column_index")
        .join(cell_totals, keys, "left")
        .select(*keys, "row_index", "column_index", revenue.alias("revenue"))
        .withColumn("revenue_millions", expr("revenue / 1e6"))
    )


def category_region_pivot(orders: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Pivot revenue into one row per category and one column per given region.

    Remaining regions are summed under ``Other``, so the schema does not depend on the data.
    """
    region = col("customer_region")
    labelled = orders.filter(region.isNotNull()).withColumn(
        "heading", when(region.isin(*regions), region).otherwise("Other")
    )
    cells = totals.aggregate_by(
        labelled, ["product_category", "heading"], [totals.REVENUE]
    )
    pivoted = cells.groupBy("product_category").pivot("heading", [*regions, "Other"])
    return (
        pivoted.agg(F.max(totals.REVENUE.column()))
        .fillna(0.0)
        .orderBy("product_category")
    )


def insights(orders: DataFrame) -> DataFrame:
    """Return one row of key metrics: totals, means, and the top category, region and payment."""
    metrics = [
        totals.MEAN_REVENUE,
        totals.MEAN_RATING,
        totals.MEAN_DISCOUNT,
        totals.PCT_DISCOUNTED,
    ]
    dimensions = [*schema.LABEL_COLUMNS, "product_id"]
    # Aggregate labels and products separately: grouping by both gives nearly one group per order.
    cells = orders.groupingSets(
        [schema.LABEL_COLUMNS, ["product_id"]], *dimensions
    ).agg(*totals.build_agg_exprs(metrics))
    groups = cells.groupingSets([[name] for name in dimensions], *dimensions).agg(
        *totals.build_rollup_exprs(metrics)
    )
    # Every clean order has a category, so the category totals sum to the grand totals.
    overall = groups.agg(
        *(
            expr(f"sum({name}) FILTER (WHERE product_category IS NOT NULL) AS {name}")
            for name in totals.get_total_names(metrics)
        ),
        top_label_by("product_category", "revenue_sum").alias("top_category"),
        top_label_by("customer_region", "revenue_sum").alias("top_region"),
        top_label_by("payment_method", "revenue_sum").alias("top_payment"),
        count("product_id").alias("unique_products"),
    )
    return overall.select(
        round_half_even(totals.REVENUE.column()).alias("total_revenue"),
        totals.ORDERS.column().alias("total_orders"),
        "top_category",
        "top_region",
        "top_payment",
        round_half_even(totals.MEAN_RATING.column()).alias("avg_rating"),
        round_half_even(totals.MEAN_DISCOUNT.column(), 1).alias("avg_discount"),
        round_half_even(totals.PCT_DISCOUNTED.column(), 1).alias("pct_discounted"),
        round_half_even(totals.MEAN_REVENUE.column()).alias("avg_order_value"),
        "unique_products",
    )


def top_label_by(label: str, amount: str) -> Column:
    """Aggregate to the non-null label with the highest amount, breaking ties by smallest label."""
    return expr(
        f"min_by({label}, struct(-{amount}, {label})) FILTER (WHERE {label} IS NOT NULL)"
    )


def rating_revenue_correlation(orders: DataFrame) -> DataFrame:
    """Compute the rating-revenue Pearson correlation per category; null if either is constant."""
    # Spark's built-in corr() raises on a constant column in ANSI mode.
    correlation = """
        CASE WHEN min(rating) < max(rating) AND min(total_revenue) < max(total_revenue)
             THEN nanvl(try_divide(
                 covar_pop(rating, total_revenue), stddev_pop(rating) * stddev_pop(total_revenue)
             ), NULL)
        END
    """
    categories = orders.groupBy("product_category").agg(
        count("*").alias("order_count"), expr(correlation).alias("r")
    )
    return categories.selectExpr(
        "product_category", "order_count", "if(abs(r) > 1, signum(r), r) AS correlation"
    )


def quarterly_seasonality(orders: DataFrame) -> DataFrame:
    """Compute each quarter's share of annual revenue and YoY change. Requires period features."""
    quarters = totals.aggregate_by(orders, ["year", "quarter"], [totals.REVENUE])
    prior_year_revenue = windows.previous_period(
        "revenue_sum", "year", within=["quarter"]
    )
    return quarters.select(
        "year",
        "quarter",
        totals.REVENUE.column().alias("revenue"),
        windows.share_of_total("revenue_sum", within=["year"]).alias(
            "share_of_year_pct"
        ),
        as_double(prior_year_revenue).alias("prior_year_revenue"),
    ).withColumn("yoy_pct", change_pct("revenue", "prior_year_revenue"))

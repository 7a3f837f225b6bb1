"""Product analyses. The catalogue grows with the data and is skewed towards a few best sellers.

Orders are always pre-aggregated per product before ranking or joining. Revenue is summed exactly
and not rounded. Orders with a null product id are excluded unless stated otherwise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    first,
    isnotnull,
    lit,
    row_number,
    zeroifnull,
)

from ordermill.functions.numeric import as_double, exact_sum, percent, ratio
from ordermill.operators import windows
from ordermill.operators.joins import attach
from ordermill.operators.ordering import with_running_totals
from ordermill.plans import totals
from ordermill.plans.marts import BY_PRODUCT, TOP_PRODUCT_COUNT
from ordermill.runtime.scratch import materialize

_SALES_MEASURES = {"revenue": totals.REVENUE, "units": totals.UNITS}


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank every product and category pair by revenue, with running totals and shares."""
    product_totals = materialize(
        totals.aggregate_by(
            _drop_null_product_ids(orders), BY_PRODUCT.keys, [totals.REVENUE]
        )
    )
    ranked = with_running_totals(
        product_totals,
        order_by=[desc("revenue_sum"), *BY_PRODUCT.keys],
        totals={"rank": lit(1), "running_sum": col("revenue_sum")},
    ).withColumn("all_revenue", product_totals.agg(F.sum("revenue_sum")).scalar())
    return ranked.select(
        *BY_PRODUCT.keys,
        "rank",
        totals.REVENUE.column().alias("revenue"),
        as_double("running_sum").alias("running_revenue"),
        percent("revenue_sum", "all_revenue").alias("share_pct"),
        percent("running_sum", "all_revenue").alias("running_share_pct"),
    )


def monthly_trend(orders: DataFrame) -> DataFrame:
    """Compute sales, running revenue, growth and revenue share per product and month.

    Requires the period columns. The number of months bounds the size of both a product's window
    partition and the broadcast table of monthly totals.
    """
    month_keys = ["year", "month"]
    product_totals = materialize(
        totals.aggregate_by(
            _drop_null_product_ids(orders),
            ["product_id", *month_keys],
            _SALES_MEASURES.values(),
        )
    )
    monthly_totals = product_totals.groupBy(*month_keys).agg(
        as_double(F.sum("revenue_sum")).alias("month_revenue")
    )
    sales = product_totals.join(broadcast(monthly_totals), month_keys).select(
        "*", *totals.columns(_SALES_MEASURES)
    )
    return sales.select(
        "product_id",
        *month_keys,
        *_SALES_MEASURES,
        windows.running_total("revenue_sum", month_keys, ["product_id"]).alias(
            "running_revenue"
        ),
        windows.growth_over_previous_row("revenue", month_keys, ["product_id"]).alias(
            "growth_pct"
        ),
        percent("revenue", "month_revenue").alias("share_of_month_pct"),
    )


def top_per_category_region(
    orders: DataFrame, count: int = TOP_PRODUCT_COUNT
) -> DataFrame:
    """Return the top products by revenue per category and region, with their share of the group.

    Each group's subtotal row is ranked with its products and sorts first. This keeps the plan to a
    single top-k, which Spark applies in every task before the shuffle, regardless of group size.
    """
    group_keys = ["product_category", "customer_region"]
    valid_orders = _drop_null_product_ids(orders).filter("customer_region IS NOT NULL")
    product_totals = totals.aggregate_by(
        valid_orders, [*group_keys, "product_id"], _SALES_MEASURES.values()
    )
    sales = product_totals.groupingSets(
        [group_keys, [*group_keys, "product_id"]], *group_keys, "product_id"
    ).agg(*totals.build_rollup_exprs(_SALES_MEASURES.values()))
    rank_window = Window.partitionBy(*group_keys).orderBy(
        isnotnull("product_id"), desc("revenue"), "product_id"
    )
    top_ranked = (
        sales.select(*group_keys, "product_id", *totals.columns(_SALES_MEASURES))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count + 1)
    )
    return top_ranked.select(
        *group_keys,
        "product_id",
        F.expr("place - 1 AS rank"),
        *_SALES_MEASURES,
        percent("revenue", first("revenue").over(rank_window)).alias("share_pct"),
    ).filter("product_id IS NOT NULL")


def compare_to_baseline(orders: DataFrame) -> DataFrame:
    """Join each order to the average price and discount of its product and category."""
    order_columns = ["row_no", *BY_PRODUCT.keys, "price", "discount_percent"]
    measures = {
        "product_orders": totals.ORDERS,
        "product_avg_price": totals.MEAN_PRICE,
        "product_avg_discount": totals.MEAN_DISCOUNT,
        "product_revenue": totals.REVENUE,
    }
    orders = materialize(orders.select(*order_columns, "total_revenue"))
    product_totals = totals.aggregate_by(
        _drop_null_product_ids(orders), BY_PRODUCT.keys, measures.values()
    )
    baselines = materialize(
        product_totals.select(*BY_PRODUCT.keys, *totals.columns(measures))
    )
    return (
        attach(orders, baselines, BY_PRODUCT.keys, spread_by="row_no")
        .withColumn("price_ratio", ratio("price", "product_avg_price"))
        .withColumn("revenue_share_pct", percent("total_revenue", "product_revenue"))
        .drop("total_revenue", "product_revenue")
    )


def revenue_bridge(orders: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change. Requires the period columns.

    For products sold in both years, the change is attributed sequentially to volume, list price
    and discount (the share of list price paid). Together with new and lost products, the five
    effects sum to the total change. Orders with a null product id are treated as one product.

    A year is included if both it and the prior year have sales. Every category with sales in
    either year has a row, so a year's rows sum to the overall revenue change.
    """
    measures = {**_SALES_MEASURES, "listed": totals.LIST_VALUE}
    yearly_totals = totals.aggregate_by(
        orders, [*BY_PRODUCT.keys, "year"], measures.values()
    )
    current_and_prior = yearly_totals.select(
        *BY_PRODUCT.keys,
        *totals.columns(measures),
        F.expr("explode(map(false, year, true, year + 1)) AS (is_prior, year)"),
    )
    product_yoy = current_and_prior.groupBy(*BY_PRODUCT.keys, "year").agg(
        *(
            F.expr(f"max({name}) FILTER (WHERE is_prior) AS prior_{name}")
            for name in measures
        ),
        *(
            F.expr(f"max({name}) FILTER (WHERE NOT is_prior) AS {name}")
            for name in measures
        ),
    )
    volume_adjusted = "prior_revenue * units / prior_units"
    price_adjusted = (
        f"nvl(prior_revenue * try_divide(listed, prior_listed), {volume_adjusted})"
    )
    bridge_exprs = {
        "prior_revenue": "prior_revenue",
        "volume_effect": f"{volume_adjusted} - prior_revenue",
        "price_effect": f"{price_adjusted} - {volume_adjusted}",
        "discount_effect": f"revenue - {price_adjusted}",
        "new_products": "if(prior_revenue IS NULL, revenue, NULL)",
        "lost_products": "if(revenue IS NULL, -prior_revenue, NULL)",
        "revenue": "revenue",
    }
    effects = product_yoy.withColumns(
        {name: F.expr(expr) for name, expr in bridge_exprs.items()}
    )
    category_effects = materialize(
        effects.groupBy("product_category", "year").agg(
            F.count("units").alias("sold"),
            F.count("prior_units").alias("sold_before"),
            *(
                zeroifnull(as_double(exact_sum(name))).alias(name)
                for name in bridge_exprs
            ),
        )
    )
    years = category_effects.groupBy("year").agg(
        F.expr("max(sold) > 0 AND max(sold_before) > 0 AS open")
    )
    bridge = category_effects.join(broadcast(years.filter("open")), "year", "left_semi")
    return bridge.select("product_category", "year", *bridge_exprs)


def _drop_null_product_ids(orders: DataFrame) -> DataFrame:
    return orders.filter("product_id IS NOT NULL")

"""Joins, referential integrity checks and reconciliation between orders and marts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, zeroifnull

from ordermill import schema
from ordermill.functions.numeric import EXACT_DECIMAL_TYPE, as_double, exact_sum
from ordermill.operators.joins import attach
from ordermill.operators.reshape import aggregate_to_rows, union_all
from ordermill.plans import marts, totals
from ordermill.runtime.scratch import materialize
from ordermill.runtime.threads import run_concurrently

#: The dashboard's many-to-one relationships from orders to marts, keyed by column prefix.
RELATED_MARTS = {
    "category": marts.CATEGORY,
    "region": marts.REGION,
    "payment": marts.PAYMENT,
    "monthly": marts.MONTHLY_TREND,
    "pair": marts.CATEGORY_REGION,
}

#: Join keys for these relationships. A mart's other keys are functionally dependent on them.
JOIN_COLUMNS = (*schema.LABEL_COLUMNS, "year", "month")

#: Maximum error per row from rounding revenue to cents.
_REVENUE_TOLERANCE = 0.005


def with_mart_context(orders: DataFrame) -> DataFrame:
    """Enrich each order with the measures of its five related marts. Requires the period columns.

    Orders with a null join key are retained, with nulls for the marts that join on that key.
    """
    shared_totals = materialize(
        marts.compute_shared_totals(orders, tuple(RELATED_MARTS.values()))
    )

    def build_lookup(prefix: str) -> DataFrame:
        mart = RELATED_MARTS[prefix]
        measure_exprs = [
            f"{name} AS {prefix}_{name}" for name in mart.measures + mart.comparisons
        ]
        return materialize(
            mart.from_totals(shared_totals).selectExpr(
                *_join_keys(mart), *measure_exprs
            )
        )

    enriched = orders.select("row_no", "order_id", *JOIN_COLUMNS, "total_revenue")
    for prefix, lookup in run_concurrently(
        orders.sparkSession, build_lookup, RELATED_MARTS
    ).items():
        enriched = attach(
            enriched, lookup, _join_keys(RELATED_MARTS[prefix]), spread_by="row_no"
        )
    return enriched


def validate_relationships(
    orders: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Check key uniqueness and referential integrity for each related mart.

    Marts are looked up by name in ``tables``. A join key containing a null never matches. The
    orders are scanned once for all five marts.
    """
    measures = [totals.ORDERS, totals.REVENUE]
    order_totals = materialize(totals.aggregate_by(orders, JOIN_COLUMNS, measures))

    def validate_mart(mart: marts.Mart) -> DataFrame:
        keys = _join_keys(mart)
        combined = union_all(
            [order_totals, tables[mart.name].selectExpr(*keys, "true AS is_mart_row")]
        )
        key_totals = combined.groupBy(*keys).agg(
            count("is_mart_row").alias("mart_rows"),
            *totals.build_rollup_exprs(measures),
        )
        match_count = expr(f"if({_has_null(keys)}, 0, mart_rows)")
        return key_totals.withColumn("matches", match_count).selectExpr(
            f"'{mart.name}' AS mart",
            "nvl(sum(mart_rows), 0) AS mart_rows",
            "count_if(matches > 1) AS repeated_keys",
            "nvl(sum(order_rows) FILTER (WHERE matches > 0), 0) AS matched_orders",
            "nvl(sum(order_rows) FILTER (WHERE matches = 0), 0) AS unmatched_orders",
            "double(sum(revenue_sum) FILTER (WHERE matches > 0)) AS matched_revenue",
        )

    return union_all(map(validate_mart, RELATED_MARTS.values()))


def reconcile(orders: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile each aggregate table, looked up by name in ``tables``, against the orders.

    A table's totals plus those of orders excluded for a null key must match the KPI revenue within
    the rounding tolerance, and the count of order ids exactly.
    """
    mart_rows = union_all(
        tables[mart.name].selectExpr(
            f"'{mart.name}' AS table_name", "total_revenue", "nb_orders"
        )
        for mart in marts.MARTS
    )
    table_totals = mart_rows.groupBy("table_name").agg(
        exact_sum("total_revenue").alias("revenue"),
        F.sum("nb_orders").alias("orders"),
        count("*").alias("table_rows"),
    )
    null_key_aggs = {
        (mart.name,): struct(
            exact_sum(f"if({_has_null(mart.keys)}, total_revenue, NULL)").alias(
                "revenue"
            ),
            expr(f"count(order_id) FILTER (WHERE {_has_null(mart.keys)}) AS orders"),
            expr("count(order_id) AS of_orders"),
        )
        for mart in marts.MARTS
    }
    reconciliation = (
        aggregate_to_rows(orders, null_key_aggs, ["table_name", "left_out"])
        .join(table_totals, "table_name", "left")
        .withColumn(
            "kpi_revenue", tables[marts.KPIS.name].select("total_revenue").scalar()
        )
    )
    revenue_diff = f"nvl(revenue, 0) + nvl(left_out.revenue, 0) - nvl(try_cast(kpi_revenue AS {EXACT_DECIMAL_TYPE}), 0)"
    is_balanced = f"""
        abs({revenue_diff}) <= {_REVENUE_TOLERANCE} * (nvl(table_rows, 0) + 1)
        AND nvl(orders, 0) + left_out.orders = left_out.of_orders
    """
    return reconciliation.select(
        "table_name",
        as_double(zeroifnull("revenue")).alias("table_revenue"),
        zeroifnull("orders").alias("table_orders"),
        as_double(zeroifnull("left_out.revenue")).alias("unassigned_revenue"),
        col("left_out.orders").alias("unassigned_orders"),
        "kpi_revenue",
        expr(is_balanced).alias("balanced"),
    )


def _join_keys(mart: marts.Mart) -> list[str]:
    return [key for key in mart.keys if key in JOIN_COLUMNS]


def _has_null(keys: Sequence[str]) -> str:
    return " OR ".join(f"{key} IS NULL" for key in keys)

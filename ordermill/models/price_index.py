"""A monthly price index that controls for changes in the product mix.

Fits the fixed-effects model ``ln(price) = a(product) + b(month)`` by least squares. Eliminating the
product effects leaves one equation per month, which the conjugate gradient method solves in a few
iterations. Each iteration scans a table with one row per product and collects only one value per
month to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, get, lit, log, nanvl

from ordermill.operators.reshape import constant_rows
from ordermill.runtime.scratch import materialize

#: Convergence threshold for the largest monthly residual, in log-price per order.
_TOLERANCE = 1e-13


def like_for_like_index(orders: DataFrame) -> DataFrame:
    """Compute the monthly price index, using the month with the most orders as the base (100).

    Requires the ``year`` and ``month`` columns. The index is null for months not connected to the
    base month through shared products, and for all months if an infinite price prevents the fit.
    """
    product_months = materialize(
        orders.filter("product_id IS NOT NULL")
        .groupBy("product_id", "year", "month")
        .agg(count("*").alias("n"), avg(log("price")).alias("log_price"))
    )
    months = product_months.groupBy("year", "month").agg(
        F.sum("n").alias("order_count")
    )
    month_rows = sorted(months.collect())
    if not month_rows:
        return months.withColumn("price_index", lit(None).cast("double"))

    schema = {**dict(months.dtypes), "position": "int"}
    indexed_months = constant_rows(
        orders.sparkSession, schema, [(*month, i) for i, month in enumerate(month_rows)]
    )
    # Each product has at most one entry per month. Products sold in only one month carry no
    # information about price changes.
    products = materialize(
        product_months.join(broadcast(indexed_months), ["year", "month"])
        .groupBy("product_id")
        .agg(
            F.expr("collect_list(struct(position, n, log_price)) AS months"),
            F.expr("sum(n) AS orders"),
            F.expr("sum(n * log_price) / sum(n) AS usual"),
        )
        .filter("size(months) > 1")
        .drop("product_id")
    )
    base_month = int(np.argmax([month.order_count for month in month_rows]))
    index_values = 100 * np.exp(
        _fit_month_effects(products, len(month_rows), base_month)
    )
    price_index = nanvl(get(lit(index_values), "position"), lit(None))
    return indexed_months.withColumn("price_index", price_index).drop("position")


def _fit_month_effects(
    products: DataFrame, num_months: int, base_month: int
) -> np.ndarray:
    """Return ``b(month) - b(base_month)`` per month, or NaN if not connected to the base month."""

    def sum_per_month(values: np.ndarray, *exprs: str) -> np.ndarray:
        """Sum SQL expressions per month.

        They can reference ``x`` (the monthly ``values``) and ``mean_x`` (its mean per product).
        """
        mean_sql = (
            "aggregate(months, 0D, (total, m) -> total + m.n * x[m.position]) / orders"
        )
        product_months = products.withColumn("x", lit(values)).withColumn(
            "mean_x", F.expr(mean_sql)
        )
        product_months = product_months.selectExpr(
            "x", "mean_x", "orders", "usual", "inline(months)"
        )
        monthly_sums = product_months.groupBy("position").agg(
            *(F.expr(f"sum({expr})") for expr in exprs)
        )
        sums = np.zeros((len(exprs), num_months))
        for position, *row in monthly_sums.collect():
            sums[:, position] = row
        return sums

    connected = np.arange(num_months) == base_month
    while True:
        overlap, diagonal, rhs = sum_per_month(
            connected.astype(float),
            "mean_x",
            "n * (1 - n / orders)",
            "n * (log_price - usual)",
        )
        newly_connected = (overlap > 0) & ~connected
        connected |= newly_connected
        if connected.all() or not newly_connected.any():
            break

    if not np.isfinite(rhs).all():
        return np.full(num_months, np.nan)
    free_mask = connected & (np.arange(num_months) != base_month)
    effects = _conjugate_gradients(
        lambda x: sum_per_month(x, "n * (x[position] - mean_x)")[0] * free_mask,
        rhs * free_mask,
        np.where(free_mask, diagonal, 1.0),
    )
    return np.where(connected, effects, np.nan)


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs``, preconditioned by its diagonal."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = preconditioned = residual / diagonal
    while np.abs(preconditioned).max() > _TOLERANCE:
        residual_dot = residual @ preconditioned
        matvec_direction = matvec(direction)
        step = residual_dot / (direction @ matvec_direction)
        solution = solution + step * direction
        residual = residual - step * matvec_direction
        preconditioned = residual / diagonal
        direction = (
            preconditioned + (residual @ preconditioned) / residual_dot * direction
        )
    return solution

"""Detect price outliers, such as misplaced decimal points, that pass all range checks.

Large outliers inflate a product's standard deviation and mask smaller ones, so sigma clipping is
repeated until no outliers remain. Equal prices are removed together, so each pass works on counts
per price and its cost does not depend on a product's number of orders.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ordermill.functions.numeric import weighted_mean, weighted_stddev
from ordermill.operators.joins import attach
from ordermill.operators.reshape import union_all
from ordermill.runtime.scratch import materialize

#: Added to the clipping threshold, so an outlier must exceed it by more than half a cent.
_PRICE_TOLERANCE = 0.005

#: Maximum number of distinct prices per product to collect into a single row (about 8 MB).
MAX_PRICES_IN_ROW = 250_000


def clip_outliers(
    orders: DataFrame,
    num_stddevs: float = 3.0,
    max_prices_in_row: int = MAX_PRICES_IN_ROW,
) -> DataFrame:
    """Return the orders whose price is an outlier for their product.

    ``removed_in`` is the 1-based pass that removed the price, and ``settled_price`` is the
    product's mean price after clipping.
    """
    order_prices = orders.filter("product_id IS NOT NULL").select(
        "row_no", "product_id", "price"
    )
    order_prices = materialize(order_prices)
    prices = materialize(
        order_prices.groupBy("product_id", "price").agg(F.count("*").alias("orders"))
    )
    outliers = materialize(_find_outliers(prices, num_stddevs, max_prices_in_row))
    clipped_means = (
        prices.join(outliers, ["product_id", "price"], "left_anti")
        .groupBy("product_id")
        .agg(weighted_mean("price", "orders").alias("settled_price"))
    )
    outlier_details = attach(
        outliers, materialize(clipped_means), ["product_id"], spread_by="price"
    )
    flagged = attach(
        order_prices,
        materialize(outlier_details),
        ["product_id", "price"],
        spread_by="row_no",
    )
    return flagged.filter("removed_in IS NOT NULL")


def _find_outliers(
    prices: DataFrame, num_stddevs: float, max_prices_in_row: int
) -> DataFrame:
    """Return each product's outlier prices and the pass that removed them.

    A distributed pass finds the products that still have outliers. Those whose prices fit in one
    row run all remaining passes within a task. Only the rest need another distributed pass.
    """
    outlier_dfs = []
    for pass_no in count(1):
        limits = materialize(_compute_clip_limits(prices, num_stddevs))
        with_limits = attach(prices, limits, ["product_id"], spread_by="price")
        fits_in_row = col("distinct_prices") <= max_prices_in_row
        outlier_dfs.append(
            _clip_in_row(with_limits.filter(fits_in_row), num_stddevs, pass_no)
        )
        if limits.filter(~fits_in_row).isEmpty():
            return union_all(outlier_dfs)
        is_outlier = "abs(price - mean) > reach AS goes"
        flagged = materialize(
            with_limits.filter(~fits_in_row).selectExpr(*prices.columns, is_outlier)
        )
        outlier_dfs.append(
            flagged.filter("goes").selectExpr(
                "product_id", "price", f"{pass_no} AS removed_in"
            )
        )
        prices = flagged.filter("NOT goes").drop("goes")


def _compute_clip_limits(prices: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute the ``mean`` and maximum allowed deviation (``reach``) of products with outliers."""
    product_stats = prices.groupBy("product_id").agg(
        F.count("*").alias("distinct_prices"),
        weighted_mean("price", "orders").alias("mean"),
        (weighted_stddev("price", "orders") * num_stddevs + _PRICE_TOLERANCE).alias(
            "reach"
        ),
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
    )
    has_outliers = (
        "distinct_prices > 1 AND greatest(mean - lowest, highest - mean) > reach"
    )
    return product_stats.filter(has_outliers).drop("lowest", "highest")


def _clip_in_row(prices: DataFrame, num_stddevs: float, first_pass: int) -> DataFrame:
    """Run all remaining clipping passes within each task, vectorized over batches of products."""

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            product_ids = batch["product_id"].to_numpy()
            product_idx = batch["prices"].value_parent_indices().to_numpy()
            price, weights = (
                field.to_numpy() for field in batch["prices"].flatten().flatten()
            )
            for pass_no in count(first_pass):
                n = np.bincount(product_idx, weights)[product_idx]
                deviation = np.abs(
                    price - np.bincount(product_idx, weights * price)[product_idx] / n
                )
                sum_squares = np.bincount(product_idx, weights * deviation**2)[
                    product_idx
                ]
                is_outlier = (
                    deviation
                    > num_stddevs * np.sqrt(sum_squares / np.maximum(n - 1, 1))
                    + _PRICE_TOLERANCE
                )
                if not is_outlier.any():
                    break
                outliers = [
                    product_ids[product_idx[is_outlier]],
                    price[is_outlier],
                    np.full(is_outlier.sum(), pass_no, np.int32),
                ]
                yield pa.record_batch(outliers, ["product_id", "price", "removed_in"])
                active = ~is_outlier & np.isin(product_idx, product_idx[is_outlier])
                product_idx = product_idx[active]
                price = price[active]
                weights = weights[active]

    products = prices.groupBy("product_id").agg(
        expr("sort_array(collect_list(struct(price, orders))) AS prices")
    )
    return products.mapInArrow(
        clip_batches, "product_id bigint, price double, removed_in int"
    )

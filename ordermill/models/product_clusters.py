"""Segment products with k-means clustering on price, discount, rating and volume."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit, log, zeroifnull

from ordermill.functions.numeric import exact_sum
from ordermill.plans import totals
from ordermill.runtime.scratch import materialize

FEATURES = ("log_price", "avg_discount", "avg_rating", "log_units")

#: Cap the partition size while keeping a minimum level of parallelism for small catalogues.
_MAX_PRODUCTS_PER_TASK, _MIN_TASKS = 1_000_000, 8

_PRICE_LIMIT = 1e12

#: K-means has converged when no centroid moves more than this many standard deviations.
_TOLERANCE = 0.005


class NotConvergedError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


def build_product_features(orders: DataFrame) -> DataFrame:
    """Build one row of features per product.

    Price and volume are log-transformed because they span orders of magnitude.
    """
    metrics = [totals.MEAN_DISCOUNT, totals.MEAN_RATING, totals.UNITS]
    discount, rating, _ = (metric.column() for metric in metrics)
    # Sum extreme prices as doubles so that an overflow in one product cannot fail the whole job.
    products = (
        orders.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            *totals.build_agg_exprs(metrics),
            exact_sum(f"if(price < {_PRICE_LIMIT}, price, 0)").alias("usual"),
            expr(f"sum(if(price < {_PRICE_LIMIT}, 0, price)) AS absurd"),
        )
    )
    avg_price = expr("nullif(double(usual) + absurd, double('inf')) / order_rows")
    features = products.select(
        "product_id", log(avg_price), discount, rating, log("unit_sum")
    )
    return features.toDF("product_id", *FEATURES)


def cluster_products(
    orders: DataFrame, num_clusters: int = 5, seed: int = 7, max_steps: int = 1000
) -> DataFrame:
    """Return each product's features and k-means ``cluster_no``, numbered by ascending price.

    Features are standardized. K-means samples its initial centroids per partition, so products are
    first repartitioned and sorted by id to make the result deterministic. Raises
    ``NotConvergedError`` if k-means does not converge within ``max_steps`` iterations.
    """
    products = materialize(build_product_features(orders))
    num_products = products.count()
    if not num_products:
        return products.withColumn("cluster_no", lit(0))

    num_partitions = max(math.ceil(num_products / _MAX_PRODUCTS_PER_TASK), _MIN_TASKS)
    partitioned = products.repartition(
        num_partitions, "product_id"
    ).sortWithinPartitions("product_id")
    # An infinite price gives a null log_price, which is imputed as 0 for clustering.
    imputed = {f"filled_{name}": zeroifnull(name) for name in FEATURES}
    assembler = VectorAssembler(inputCols=list(imputed), outputCol="unscaled")
    vectors = materialize(
        assembler.transform(partitioned.withColumns(imputed)).drop(*imputed)
    )
    scaler = StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
    vectors = scaler.fit(vectors).transform(vectors)
    # The block solver fails if there are fewer distinct products than clusters.
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=max_steps + 1, tol=_TOLERANCE, solver="row"
    )
    model = kmeans.fit(vectors)
    if model.summary.numIter > max_steps:
        raise NotConvergedError(f"k-means did not converge in {max_steps} steps")

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ranks = [sorted(centroids).index(centroid) for centroid in centroids]
    cluster_no = get(lit(cluster_ranks), "prediction").alias("cluster_no")
    return model.transform(vectors).select(*products.columns, cluster_no)

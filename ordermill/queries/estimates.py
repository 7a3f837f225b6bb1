"""Queries for approximate aggregates and statistical models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs import reports
from ordermill.models.discount_effect import fit_per_category
from ordermill.models.high_rating import score_holdout_orders
from ordermill.models.price_index import like_for_like_index
from ordermill.models.price_outliers import clip_outliers
from ordermill.models.product_clusters import cluster_products
from ordermill.models.revenue_forecast import forecast_month
from ordermill.plans import approximate
from ordermill.queries import inputs


def approx_segment_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quintile and quartile edges of price and revenue, overall and per category."""
    return approximate.segment_edges(inputs.load_clean_orders(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product counts per category and period from stored monthly sketches."""
    warehouse = inputs.create_empty_warehouse(spark)
    return reports.estimate_distinct_products(
        inputs.load_orders_with_periods(spark, data_dir), warehouse
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.1% of all orders, with estimated counts."""
    return approximate.frequent_products(inputs.load_clean_orders(spark, data_dir))


def price_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with outlier prices by iteratively removing each product's outliers."""
    return clip_outliers(inputs.load_clean_orders(spark, data_dir))


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that is unaffected by changes in the product mix."""
    return like_for_like_index(inputs.load_orders_with_periods(spark, data_dir))


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into five segments by price, discount, rating and volume."""
    return cluster_products(inputs.load_clean_orders(spark, data_dir))


def discount_quantity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the additional units sold per percentage point of discount, by category."""
    return fit_per_category(inputs.load_clean_orders(spark, data_dir))


def high_rating_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 7, 1)
) -> DataFrame:
    """Train on orders before ``cutoff`` and predict the high-rating probability for the rest."""
    return score_holdout_orders(inputs.load_clean_orders(spark, data_dir), cutoff)


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, year: int = 2023, month: int = 12
) -> DataFrame:
    """Return forecast, baseline and actual daily revenue per category for a holdout month."""
    return forecast_month(inputs.load_clean_orders(spark, data_dir), year, month)

"""Product analyses across the full catalogue."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import products
from ordermill.queries import inputs


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue to measure revenue concentration (Pareto analysis)."""
    return products.revenue_concentration(inputs.load_clean_orders(spark, data_dir))


def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, cumulative revenue, growth and monthly share by product and month."""
    return products.monthly_trend(inputs.load_orders_with_periods(spark, data_dir))


def top_products_per_category_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 best-selling products for each category-region pair."""
    return products.top_per_category_region(inputs.load_clean_orders(spark, data_dir))


def orders_vs_product_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order with its product's baseline price and discount."""
    return products.compare_to_baseline(inputs.load_clean_orders(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's YoY revenue change into volume, price, discount and assortment."""
    return products.revenue_bridge(inputs.load_orders_with_periods(spark, data_dir))

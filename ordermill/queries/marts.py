"""Standalone queries for the intermediate tables and marts."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import marts
from ordermill.queries import inputs


def int_orders_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, units, order count and averages by product and category."""
    return marts.BY_PRODUCT.build(inputs.load_clean_orders(spark, data_dir))


def int_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order count, revenue, units and averages, with all-time cumulative revenue."""
    return marts.DAILY_SALES.build(inputs.load_clean_orders(spark, data_dir))


def mart_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of overall business KPIs."""
    return marts.build_kpis(
        marts.compute_product_totals(inputs.load_clean_orders(spark, data_dir))
    )


def mart_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and revenue share by category."""
    return marts.CATEGORY.build(inputs.load_clean_orders(spark, data_dir))


def mart_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, volume, averages and revenue share by customer region."""
    return marts.REGION.build(inputs.load_clean_orders(spark, data_dir))


def mart_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, volume, average order value and revenue share by payment method."""
    return marts.PAYMENT.build(inputs.load_clean_orders(spark, data_dir))


def mart_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, volume and averages, with cumulative revenue and growth."""
    return marts.MONTHLY_TREND.build(inputs.load_orders_with_periods(spark, data_dir))


def weekly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, order count, units and growth by ISO week, without splitting at year end."""
    return marts.build_weekly_trend(inputs.load_clean_orders(spark, data_dir))


def mart_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, volume, rating and growth by quarter."""
    return marts.QUARTERLY.build(inputs.load_orders_with_periods(spark, data_dir))


def mart_category_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, order count and rating for each category-region pair in the data."""
    return marts.CATEGORY_REGION.build(inputs.load_clean_orders(spark, data_dir))


def mart_discount_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, order count, rating and quantity by discount band."""
    return marts.DISCOUNT_ANALYSIS.build(inputs.load_orders_with_bands(spark, data_dir))


def mart_rating_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, order count, reviews, price and discount by rating band."""
    return marts.RATING_ANALYSIS.build(inputs.load_orders_with_bands(spark, data_dir))


def mart_volume_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, orders, units and discount by volume band and for orders over 100 units."""
    return marts.build_volume_segments(inputs.load_orders_with_bands(spark, data_dir))


def mart_price_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, order count, rating, discount and units by exact price quintile."""
    return marts.build_price_segments(inputs.load_clean_orders(spark, data_dir))


def mart_category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and order count by category and month."""
    return marts.CATEGORY_MONTHLY.build(
        inputs.load_orders_with_periods(spark, data_dir)
    )


def mart_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 product-category pairs, ranked by revenue."""
    top_products = marts.rank_top_products(int_orders_by_product(spark, data_dir))
    return marts.TOP_PRODUCTS.in_order(top_products.select(*marts.TOP_PRODUCTS.columns))

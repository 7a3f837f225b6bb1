"""Exploratory data analysis (EDA) queries: the full report and its individual sections."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs import reports
from ordermill.plans import exploration
from ordermill.plans.quality import KNOWN_REGIONS
from ordermill.queries import inputs


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full EDA report and return the data for its revenue bar charts."""
    return reports.build_exploration_report(
        inputs.create_processed_warehouse(spark, data_dir)
    )["eda_revenue_charts"]


def eda_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, date range, categories, regions and remaining nulls of the clean orders."""
    return exploration.overview(inputs.load_orders_with_bands(spark, data_dir))


def eda_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, dispersion and exact quartiles for the five main numeric columns."""
    return exploration.describe(inputs.load_clean_orders(spark, data_dir))


def eda_discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean order value and mean quantity per discount band."""
    return exploration.discount_impact(inputs.load_orders_with_bands(spark, data_dir))


def eda_category_region_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category-by-region revenue heat map, filling empty cells with 0."""
    return exploration.category_region_matrix(inputs.load_clean_orders(spark, data_dir))


def eda_category_region_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the revenue heat map to wide format, with one column per known region."""
    return exploration.category_region_pivot(
        inputs.load_clean_orders(spark, data_dir), KNOWN_REGIONS
    )


def eda_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of rating (20 bins) and price (30 bins)."""
    return exploration.histograms(inputs.load_clean_orders(spark, data_dir))


def eda_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row with totals, means and the top category, region and payment method."""
    return exploration.insights(inputs.load_clean_orders(spark, data_dir))


def rating_revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between order rating and revenue per category."""
    return exploration.rating_revenue_correlation(
        inputs.load_clean_orders(spark, data_dir)
    )


def quarterly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quarter's share of the annual total and its year-over-year change."""
    return exploration.quarterly_seasonality(
        inputs.load_orders_with_periods(spark, data_dir)
    )

"""Queries for the dashboard's measures and detail views."""

from pyspark.sql import DataFrame, SparkSession

from ordermill import schema
from ordermill.jobs import reports
from ordermill.plans import dashboard, features, marts, relationships
from ordermill.queries import inputs
from ordermill.sources import datasets

#: Default slicer selection for the order detail view.
DEFAULT_SELECTION: dashboard.Selection = {
    "year": [2023],
    "quarter": ["Q3", "Q4"],
    "product_category": ["Gadgets", "Apparel", "Toys, Puzzles"],
    "customer_region": ["Europe", "Asia"],
    "payment_method": None,
}


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine order measures for each saved view."""
    views = datasets.dashboard_views(spark, data_dir)
    return dashboard.measures_per_view(
        features.with_pricing(inputs.load_orders_with_periods(spark, data_dir)), views
    )


def dashboard_measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine order measures for each combination of slicer values, with all subtotals."""
    return dashboard.build_measure_cube(
        features.with_pricing(inputs.load_orders_with_periods(spark, data_dir))
    )


def measures_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine order measures per category and weekday, to plan promotions and staffing."""
    orders = features.with_pricing(
        features.with_calendar(inputs.load_clean_orders(spark, data_dir))
    )
    return dashboard.measures(
        orders, by=["product_category", "day_of_week", "is_weekend"]
    )


def measure_revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue year over year, by year and by month, for each saved view."""
    views = datasets.dashboard_views(spark, data_dir)
    return dashboard.revenue_year_over_year(
        inputs.load_orders_with_periods(spark, data_dir), views
    )


def measure_revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue month over month within the same year, for each saved view."""
    views = datasets.dashboard_views(spark, data_dir)
    return dashboard.revenue_month_over_month(
        inputs.load_orders_with_periods(spark, data_dir), views
    )


def measure_cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue up to each month number over all years to date, per saved view."""
    views = datasets.dashboard_views(spark, data_dir)
    return dashboard.cumulative_revenue(
        inputs.load_orders_with_periods(spark, data_dir), views
    )


def measure_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total revenue for each saved view's categories."""
    views = datasets.dashboard_views(spark, data_dir)
    return dashboard.compute_revenue_share(
        marts.CATEGORY.build(inputs.load_clean_orders(spark, data_dir)), views
    )


def slice_orders(
    spark: SparkSession,
    data_dir: str,
    selection: dashboard.Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Filter order details by a slicer selection. Segments are still computed over all orders."""
    raw_df = datasets.raw_orders(spark, data_dir)
    return dashboard.slice_raw_orders(raw_df, selection).select(*schema.STAGING)


def orders_with_mart_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders with category, region, payment, monthly and category-region mart measures."""
    return relationships.with_mart_context(
        inputs.load_orders_with_periods(spark, data_dir)
    )


def revenue_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down total revenue by category, region and product for the drill-down tree."""
    return dashboard.revenue_decomposition(inputs.load_clean_orders(spark, data_dir))


def discount_revenue_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, unbiased sample of 1,000 orders to plot discount against revenue."""
    return dashboard.sample_scatter_points(inputs.load_clean_orders(spark, data_dir))


def dashboard_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue drill-down tree for each saved view."""
    views = datasets.dashboard_views(spark, data_dir)
    return dashboard.revenue_decomposition_per_view(
        inputs.load_orders_with_periods(spark, data_dir), views
    )


def dashboard_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, unbiased sample of 1,000 orders to plot for each saved view."""
    views = datasets.dashboard_views(spark, data_dir)
    return dashboard.scatter_sample_per_view(
        inputs.load_orders_with_periods(spark, data_dir), views
    )


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard tables for every saved view and return the chart data."""
    warehouse = inputs.create_processed_warehouse(spark, data_dir)
    views = datasets.dashboard_views(spark, data_dir)
    return reports.prepare_dashboard(warehouse, views)["dashboard_charts"]

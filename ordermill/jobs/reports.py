"""Reporting and validation jobs that run on the warehouse layers after a refresh."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from ordermill import schema
from ordermill.jobs import tables
from ordermill.plans import (
    approximate,
    audits,
    dashboard,
    exploration,
    marts,
    quality,
    relationships,
)
from ordermill.runtime.threads import run_concurrently
from ordermill.sources.warehouse import Table, Warehouse

QUARANTINE = Table("rejected_orders", {**schema.SET_ASIDE, "first_row_no": "bigint"})
PRODUCT_SKETCHES = Table(
    "product_sketches",
    {
        **schema.get_column_types("product_category", "year", "month"),
        "order_count": "bigint",
        "sketch": "binary",
    },
)

#: Plans for the exploratory report, keyed by output table name.
EXPLORATION_PLANS = {
    "eda_revenue_charts": exploration.revenue_charts,
    "eda_overview": exploration.overview,
    "eda_describe": exploration.describe,
    "eda_insights": exploration.insights,
    "eda_discount_impact": exploration.discount_impact,
    "eda_category_region_matrix": exploration.category_region_matrix,
    "eda_histograms": exploration.histograms,
}

#: Plans for the dashboard, keyed by output table name. Each takes the orders and the saved views.
DASHBOARD = {
    "dashboard_charts": dashboard.charts_per_view,
    "dashboard_measures": dashboard.measures_per_view,
    "measure_revenue_share": lambda orders, views: dashboard.compute_revenue_share(
        marts.CATEGORY.build(orders), views
    ),
    "measure_revenue_yoy": dashboard.revenue_year_over_year,
    "measure_revenue_mom": dashboard.revenue_month_over_month,
    "measure_cumulative_revenue": dashboard.cumulative_revenue,
    "dashboard_drill_down": dashboard.revenue_decomposition_per_view,
    "dashboard_scatter_sample": dashboard.scatter_sample_per_view,
}


def build_quality_reports(raw: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build data quality reports for the raw and processed tables."""
    return {
        "raw": quality.build_raw_report(raw),
        "processed": quality.build_processed_report(
            warehouse.read(tables.PROCESSED_ORDERS)
        ),
    }


def check_expectations(
    raw: DataFrame,
    warehouse: Warehouse,
    years: tuple[int, int] = quality.PLAUSIBLE_YEARS,
    regions: Sequence[str] = quality.KNOWN_REGIONS,
) -> DataFrame:
    """Validate the raw and processed tables, returning one result per expectation."""
    processed = warehouse.read_as_stored(tables.PROCESSED_ORDERS)
    return quality.run_expectation_suite(raw, processed, years, regions)


def quarantine(
    raw: DataFrame, warehouse: Warehouse, date_patterns: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the quarantine table with the raw rows rejected by cleaning, and return it."""
    return warehouse.write(QUARANTINE, audits.get_rejected_rows(raw, date_patterns))


def build_exploration_report(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rebuild the exploratory report from the processed orders and return the written tables."""
    return _write_report_tables(
        warehouse, EXPLORATION_PLANS, warehouse.read(tables.PROCESSED_ORDERS)
    )


def prepare_dashboard(warehouse: Warehouse, views: DataFrame) -> dict[str, DataFrame]:
    """Rebuild the dashboard data for the saved views and return the written tables."""
    return _write_report_tables(
        warehouse, DASHBOARD, warehouse.read(tables.PROCESSED_ORDERS), views
    )


def estimate_distinct_products(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the monthly sketches and use them to estimate distinct products for all periods."""
    sketches = warehouse.write(PRODUCT_SKETCHES, approximate.product_sketches(orders))
    return approximate.distinct_products(sketches)


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Check that each stored aggregate table accounts for all revenue and all orders."""
    stored_tables = {table.name: warehouse.read(table) for table in tables.LOADED}
    return relationships.reconcile(stored_tables[tables.STAGING.name], stored_tables)


def check_dashboard_model(warehouse: Warehouse) -> DataFrame:
    """Load the dashboard's twelve CSV exports and validate its five relationships.

    Raises an error if an export's header, or any value read, does not match the table schema.
    """
    exports = {table.name: warehouse.read_export(table) for table in tables.DASHBOARD}
    orders = exports.pop(tables.STAGING.name)

    def force_full_scan(name: str) -> None:
        exports[name].write.format("noop").mode("overwrite").save()

    run_concurrently(warehouse.spark, force_full_scan, exports)
    return relationships.validate_relationships(orders, exports)


def _write_report_tables(
    warehouse: Warehouse,
    plans: Mapping[str, Callable[..., DataFrame]],
    *inputs: DataFrame
) -> dict[str, DataFrame]:
    def write_table(name: str) -> DataFrame:
        df = plans[name](*inputs)
        return warehouse.write(Table(name, dict(df.dtypes)), df)

    return run_concurrently(warehouse.spark, write_table, plans)

"""Warehouse jobs run against a data directory. Each reads back and returns its stored output."""

from pyspark.sql import DataFrame, SparkSession

from ordermill import schema
from ordermill.jobs import reports, tables
from ordermill.jobs.load import load
from ordermill.jobs.refresh import inventory
from ordermill.jobs.transform import clustered_by_date, store_processed, transform
from ordermill.plans import features
from ordermill.queries import inputs
from ordermill.sources import datasets
from ordermill.sources.warehouse import Table


def transform_processed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and export the processed table. Fails if an otherwise valid order has a bad date."""
    warehouse = inputs.create_empty_warehouse(spark)
    transform(datasets.raw_orders(spark, data_dir), warehouse)
    return warehouse.read(tables.PROCESSED_ORDERS)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table, which provides order-level detail for the dashboard."""
    orders = features.enrich(
        clustered_by_date(inputs.load_clean_orders(spark, data_dir))
    )
    return inputs.create_empty_warehouse(spark).write(tables.STAGING, orders)


def load_warehouse_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and export the 15 tables of the load step and return their inventory.

    Like the upstream transform, this fails if an otherwise valid order has a malformed date.
    """
    warehouse = inputs.create_empty_warehouse(spark)
    store_processed(datasets.raw_orders(spark, data_dir), warehouse)
    load(warehouse)
    return inventory(warehouse, tables.LOADED)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables and reconcile each aggregate against total revenue and order count."""
    warehouse = inputs.create_processed_warehouse(spark, data_dir)
    load(warehouse, export=False)
    return reports.reconcile(warehouse)


def dashboard_model_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and reimport the 12 dashboard tables and validate their relationships."""
    warehouse = inputs.create_processed_warehouse(spark, data_dir)
    load(warehouse, only=tables.DASHBOARD)
    return reports.check_dashboard_model(warehouse)


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the clean orders through CSV. Lossless except that empty labels become null."""
    table = Table("clean_orders", schema.get_column_types("row_no", *schema.ORDER))
    warehouse = inputs.create_empty_warehouse(spark)
    warehouse.export(table, inputs.load_clean_orders(spark, data_dir))
    return warehouse.read_export(table)

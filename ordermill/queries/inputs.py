"""Shared query inputs, built from the raw orders in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs.transform import store_processed
from ordermill.plans import cleaning, features
from ordermill.runtime.scratch import new_folder
from ordermill.sources import datasets
from ordermill.sources.warehouse import Warehouse


def load_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw orders."""
    return cleaning.clean_orders(datasets.raw_orders(spark, data_dir))


def load_orders_with_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean orders with year, quarter and month columns."""
    return features.with_periods(load_clean_orders(spark, data_dir))


def load_orders_with_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean orders with discount, rating and volume bands."""
    return features.with_fixed_segments(load_clean_orders(spark, data_dir))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch storage, with exports compressed to save space."""
    return Warehouse(spark, new_folder(spark, "warehouse"), compress_exports=True)


def create_processed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and populate its processed table with the clean orders."""
    warehouse = create_empty_warehouse(spark)
    store_processed(
        datasets.raw_orders(spark, data_dir), warehouse, drop_bad_dates=True
    )
    return warehouse

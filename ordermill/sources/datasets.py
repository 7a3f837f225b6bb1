"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ordermill import schema
from ordermill.runtime.session import tune_partitioning


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested order history, which is typed but not cleaned."""
    return _read(spark, data_dir, "raw_orders", schema.RAW)


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders delivered after the history. Rows with the same ``row_no`` are duplicates."""
    return _read(spark, data_dir, "order_feed", schema.RAW)


def order_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed CSV order files, one row per line."""
    return _read(spark, data_dir, "order_file_lines", schema.FILE_LINES)


def dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard's saved slicer selections."""
    return _read(spark, data_dir, "dashboard_views", schema.DASHBOARD_VIEW)


def read_feed_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read one feed batch of raw orders from a Parquet file or directory."""
    return spark.read.schema(schema.to_ddl(schema.RAW)).parquet(path)


def read_saved_views(spark: SparkSession, path: str) -> DataFrame:
    """Read saved slicer selections from a Parquet file or directory."""
    return spark.read.schema(schema.to_ddl(schema.DASHBOARD_VIEW)).parquet(path)


def _read(
    spark: SparkSession, data_dir: str, name: str, columns: schema.Columns
) -> DataFrame:
    path = f"{data_dir}/{name}.parquet"
    tune_partitioning(spark, path)
    return spark.read.schema(schema.to_ddl(columns)).parquet(path)

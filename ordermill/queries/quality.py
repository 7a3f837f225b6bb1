"""Data quality reports for the source files, raw rows and clean orders."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs import reports
from ordermill.plans import audits, file_audits, quality
from ordermill.queries import inputs
from ordermill.sources import datasets


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rejected CSV line with its location and rejection reason."""
    return file_audits.build_reject_report(datasets.order_file_lines(spark, data_dir))


def csv_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file and compare them with the declared schema."""
    return file_audits.profile_schema(datasets.order_file_lines(spark, data_dir))


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw table's columns with their data types and non-null counts."""
    return quality.column_inventory(datasets.raw_orders(spark, data_dir))


def quality_report_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw table's size, missing values, duplicate order IDs and invalid values."""
    return quality.build_raw_report(datasets.raw_orders(spark, data_dir))


def quality_report_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored processed table's size, critical nulls, distributions and statistics."""
    warehouse = inputs.create_processed_warehouse(spark, data_dir)
    return reports.build_quality_reports(
        datasets.raw_orders(spark, data_dir), warehouse
    )["processed"]


def expectation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each expectation on the raw table and the stored processed table."""
    warehouse = inputs.create_processed_warehouse(spark, data_dir)
    return reports.check_expectations(datasets.raw_orders(spark, data_dir), warehouse)


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that cleaning drops as duplicates, drops as invalid, or retains."""
    return audits.build_cleaning_audit(datasets.raw_orders(spark, data_dir))


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped by cleaning and list each with the rule it failed."""
    quarantined = reports.quarantine(
        datasets.raw_orders(spark, data_dir), inputs.create_empty_warehouse(spark)
    )
    rejection_cols = ["reason", "column_name", "first_row_no"]
    return quarantined.select("row_no", "order_id", "source_file", *rejection_cols)


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate orders, flagging conflicts and orders dropped for an invalid first row."""
    return audits.find_duplicate_conflicts(datasets.raw_orders(spark, data_dir))


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, invalid rows and malformed dates per source file."""
    return audits.source_file_quality(datasets.raw_orders(spark, data_dir))


def price_coherence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products whose net prices do not match price and discount, with the amount affected."""
    return audits.find_price_inconsistencies(inputs.load_clean_orders(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a category, region or payment method across mart rows."""
    return audits.find_label_variants(inputs.load_clean_orders(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with no orders or with anomalous order counts relative to surrounding weeks."""
    return audits.detect_daily_volume_anomalies(
        inputs.load_clean_orders(spark, data_dir)
    )

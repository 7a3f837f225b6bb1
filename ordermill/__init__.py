"""Sales analytics for shop orders on Apache Spark: from CSV exports to marts and dashboards."""

__version__ = "0.1.0"

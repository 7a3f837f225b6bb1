"""Clean orders and their derived columns, one row per order."""

from pyspark.sql import DataFrame, SparkSession

from ordermill import schema
from ordermill.plans import features
from ordermill.queries import inputs
from ordermill.runtime.scratch import materialize


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's first row, if valid, with the date parsed and labels trimmed."""
    return inputs.load_clean_orders(spark, data_dir).select("row_no", *schema.ORDER)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean order's date and its seven calendar columns."""
    orders = features.with_calendar(inputs.load_clean_orders(spark, data_dir))
    return orders.select("row_no", "order_id", "order_date", *schema.CALENDAR)


def pricing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit revenue, discount amount, effective margin and net price check per order."""
    orders = features.with_pricing(inputs.load_clean_orders(spark, data_dir))
    return orders.select("row_no", "order_id", *schema.PRICING)


def fixed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean order's discount, rating and volume bands and its high-rating flag."""
    segment_cols = [
        "discount_segment",
        "rating_segment",
        "volume_segment",
        "is_high_rating",
    ]
    return inputs.load_orders_with_bands(spark, data_dir).select(
        "row_no", "order_id", *segment_cols
    )


def quantile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean order its exact price quintile and flag the top 20% by revenue."""
    orders = inputs.load_clean_orders(spark, data_dir).select(
        "row_no", "order_id", *features.QUANTILE_COLUMNS
    )
    return features.with_quantile_segments(materialize(orders))

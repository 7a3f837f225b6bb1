"""Deduplicate, validate and normalize raw rows into clean orders.

Deduplication keeps each order's first row and runs before validation. If that row is invalid, the
order is dropped even when a later row is valid. ``plans.audits`` reports the impact.

Dates use the ISO format. Functions that validate rows accept more formats via ``date_patterns``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill import schema
from ordermill.functions.dates import parse_date
from ordermill.functions.text import strip
from ordermill.operators.dedup import (
    range_partition_candidates,
    keep_first,
    split_duplicate_candidates,
)

#: Columns that must not be null.
CRITICAL_COLUMNS = (
    "order_date",
    "product_category",
    "price",
    "total_revenue",
    "quantity_sold",
)
#: Columns that must be greater than 0.
POSITIVE_COLUMNS = ("price", "total_revenue", "quantity_sold")
#: Inclusive lower and upper bounds per column.
VALID_RANGES = {"discount_percent": (0, 100), "rating": (0, 5)}


class ValidationRule(NamedTuple):
    """A SQL predicate that a raw row must satisfy. A null result counts as a failure."""

    reason: str
    column: str
    holds: str


def in_range(column: str) -> str:
    """Return a SQL predicate that checks a column against its ``VALID_RANGES`` bounds."""
    low, high = VALID_RANGES[column]
    return f"{column} >= {low} AND {column} <= {high}"


#: In priority order: the first failure is reported. The date format is checked after all of these.
VALIDATION_RULES = (
    *(
        ValidationRule("missing_value", column, f"{column} IS NOT NULL")
        for column in CRITICAL_COLUMNS
    ),
    *(
        ValidationRule("not_positive", column, f"{column} > 0")
        for column in POSITIVE_COLUMNS
    ),
    *(
        ValidationRule("out_of_range", column, in_range(column))
        for column in VALID_RANGES
    ),
)

#: Corrections also require an order id.
ORDER_ID_RULE = ValidationRule("missing_value", "order_id", "order_id IS NOT NULL")


def build_dedup_rule(first_row_condition: str) -> ValidationRule:
    """Build a rule that rejects duplicates, given a SQL predicate for an order's first row."""
    return ValidationRule("duplicate", "order_id", first_row_condition)


def clean_orders(
    raw: DataFrame,
    order_by: Sequence[str] = ("row_no",),
    date_patterns: Sequence[str] = (),
) -> DataFrame:
    """Return each order's first row, if valid, with the date parsed and labels trimmed.

    Other columns pass through, and revenue is not recomputed. Cleaning is idempotent.
    """
    return filter_valid_rows(first_rows(raw, order_by, date_patterns))


def first_rows(
    raw: DataFrame,
    order_by: Sequence[str] = ("row_no",),
    date_patterns: Sequence[str] = (),
) -> DataFrame:
    """Run ``validate`` and keep each order's first row, valid or not. Null ids form one group."""
    return keep_first(validate(raw, date_patterns), ["order_id"], order_by)


def deduplicate_stored_orders(
    raw: DataFrame, date_patterns: Sequence[str] = ()
) -> DataFrame:
    """Compute ``first_rows`` for a stored table without shuffling single-row orders.

    If the table's partitions would use at most half the cores, shuffle it all for more parallelism.
    """
    if (
        2 * raw.rdd.getNumPartitions()
        <= raw.sparkSession.sparkContext.defaultParallelism
    ):
        return first_rows(raw, date_patterns=date_patterns)
    duplicate_candidates, unique_rows = split_duplicate_candidates(raw, "order_id")
    return validate(unique_rows, date_patterns).union(
        first_rows(duplicate_candidates, date_patterns=date_patterns)
    )


def repartition_by_id_range(raw: DataFrame) -> DataFrame:
    """Prepare raw rows for cleaning when the output should be range-partitioned by order id."""
    return range_partition_candidates(raw, "order_id", ["row_no"])


def validate(raw: DataFrame, date_patterns: Sequence[str] = ()) -> DataFrame:
    """Parse ``order_date`` and add ``meets_rules`` and ``is_valid`` (rules met and date parsed).

    Validating before deduplication lets Spark prune the columns used only by the rules before the
    shuffle.
    """
    meets_rules = expr(
        f"({' AND '.join(rule.holds for rule in VALIDATION_RULES)}) IS TRUE"
    )
    validated = nan_to_null(raw).withColumns(
        {
            "meets_rules": meets_rules,
            "order_date": parse_date("order_date", date_patterns),
        }
    )
    return validated.withColumn(
        "is_valid", expr("meets_rules AND order_date IS NOT NULL")
    )


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Keep the valid rows from ``validate``, trim their labels and drop both validation flags."""
    return strip_labels(validated.filter("is_valid").drop("meets_rules", "is_valid"))


def clean_corrections(feed: DataFrame, date_patterns: Sequence[str] = ()) -> DataFrame:
    """Return the valid rows that have an order id, cleaned but not deduplicated."""
    return filter_valid_rows(validate(feed, date_patterns)).filter(ORDER_ID_RULE.holds)


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed on ``row_no``, which stays the same when a file is redelivered."""
    return keep_first(feed, ["row_no"], ["extracted_at"])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark orders NaN above all numbers, so it would pass ``> 0``."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: expr(f"nanvl(`{name}`, NULL)") for name in double_columns}
    )


def strip_labels(df: DataFrame) -> DataFrame:
    """Trim whitespace from category, region and payment. Blank values become ``''``."""
    return df.withColumns({name: strip(name) for name in schema.LABEL_COLUMNS})


def set_aside(
    raw: DataFrame, first_rule: ValidationRule, date_patterns: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that fail ``first_rule`` or validation, with all original values intact.

    ``reason`` and ``column_name`` identify the first rule that each row fails.
    """
    rules = (
        first_rule,
        *VALIDATION_RULES,
        ValidationRule("bad_date", "order_date", "_day IS NOT NULL"),
    )
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN struct('{reason}' AS reason, '{column}' AS column_name)"
        for reason, column, condition in rules
    )
    normalized = nan_to_null(raw.selectExpr("*", "struct(*) AS _row"))
    flagged = normalized.withColumn(
        "_day", parse_date("order_date", date_patterns)
    ).selectExpr("_row", f"CASE {when_clauses} END AS _defect")
    return flagged.filter("_defect IS NOT NULL").select("_row.*", "_defect.*")

"""Data quality reports and expectations. Violations are returned as rows, not raised as errors."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, struct, when

from ordermill import schema
from ordermill.functions.dates import QUARTER_NAMES, utc_timestamp
from ordermill.functions.numeric import (
    as_double,
    exact_sum,
    percent,
    ratio,
    round_half_even,
)
from ordermill.functions.text import strip
from ordermill.operators.dedup import count_duplicates
from ordermill.operators.reshape import aggregate_to_rows, union_all
from ordermill.plans import cleaning

#: The regions that the business sells to, and the plausible range of order years.
KNOWN_REGIONS = (
    "North America",
    "Asia",
    "Europe",
    "Middle East",
    "South America",
    "Africa",
    "Oceania",
)
PLAUSIBLE_YEARS = (2020, 2030)

#: The ``subject`` value for table-level metrics.
WHOLE_TABLE = "*"


class SchemaError(TypeError):
    """Raised when a required column is missing or has the wrong data type."""


def column_inventory(df: DataFrame) -> DataFrame:
    """Return each column's position, name, data type, row count and non-null count, in order."""
    count_exprs = {
        (str(position), name, dtype): struct(
            count("*").alias("row_count"), count(f"`{name}`").alias("filled")
        )
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    }
    output_columns = ["position", "column_name", "data_type", "counts"]
    return aggregate_to_rows(
        cleaning.nan_to_null(df), count_exprs, output_columns
    ).selectExpr("int(position) AS position", "column_name", "data_type", "counts.*")


def build_raw_report(raw_df: DataFrame) -> DataFrame:
    """Report the shape, null counts, duplicate order ids and invalid values of the raw data.

    NaN is treated as null. Null counts and their ``pct`` are listed only for columns with nulls.
    """
    raw_df = cleaning.nan_to_null(raw_df).drop("row_no")
    count_exprs = {
        **_shape_metrics(raw_df),
        **{
            ("nulls", name): expr(f"count_if(`{name}` IS NULL)")
            for name in raw_df.columns
        },
        **{
            ("negative", name): expr(f"count_if({name} < 0)")
            for name in ("price", "total_revenue")
        },
        **{
            ("out_of_range", name): _count_violations(expr(cleaning.in_range(name)))
            for name in cleaning.VALID_RANGES
        },
    }
    row_count = F.max(expr("if(metric = 'rows', n, NULL)")).over(Window.partitionBy())
    profile = aggregate_to_rows(
        raw_df, count_exprs, ["metric", "subject", "n"]
    ).withColumn(
        "pct", when(expr("metric = 'nulls'"), round_half_even(percent("n", row_count)))
    )
    duplicates = count_duplicates(raw_df, "order_id").selectExpr(
        "'duplicates' AS metric", "'order_id' AS subject", "surplus AS n"
    )
    return union_all([profile.filter("metric <> 'nulls' OR n > 0"), duplicates])


def build_processed_report(
    processed_df: DataFrame, reported_at: datetime | None = None
) -> DataFrame:
    """Report shape, critical nulls, statistics, date range, and orders per category and region."""
    mean_decimals = {"total_revenue": 2, "price": 2, "discount_percent": 1, "rating": 2}
    statistics = {
        **_shape_metrics(processed_df.drop("row_no")),
        **{
            ("critical_nulls", name): expr(f"count_if({name} IS NULL)")
            for name in (*cleaning.CRITICAL_COLUMNS, "rating")
        },
        ("sum", "total_revenue"): round_half_even(
            as_double(exact_sum("total_revenue"))
        ),
        **{
            ("mean", name): round_half_even(
                ratio(exact_sum(name), count(name)), decimals
            )
            for name, decimals in mean_decimals.items()
        },
    }

    def build_entry(subject: Column, value: Column) -> Column:
        return struct(subject, value).cast("struct<subject string, value double>")

    entries = {
        labels: build_entry(lit(labels[1]), value)
        for labels, value in statistics.items()
    } | {
        (metric, "order_date"): build_entry(
            agg_fn("order_date").cast("string"), lit(None)
        )
        for metric, agg_fn in (("first_date", F.min), ("last_date", F.max))
    }
    summary = aggregate_to_rows(processed_df, entries, ["metric", "column", "entry"])
    sections = [
        summary.select("metric", "entry.*").filter("subject IS NOT NULL"),
        processed_df.selectExpr(
            "'distinct' AS metric",
            "'product_id' AS subject",
            "double(count(DISTINCT product_id)) AS value",
        ),
        compute_distributions(
            processed_df, {"category": "product_category", "region": "customer_region"}
        ),
    ]
    return union_all(sections).withColumn("reported_at", utc_timestamp(reported_at))


def compute_distributions(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Compute the frequency distribution for each ``metric: column`` pair.

    Each row holds a label (``subject``), its row count (``value``) and its ``pct``, most frequent
    first. Null labels are omitted from the output but count towards the total.
    """
    labels = df.selectExpr(
        *(f"{column} AS {metric}" for metric, column in columns.items())
    )
    grouped = labels.unpivot([], list(columns), "metric", "subject").groupBy(
        "metric", "subject"
    )
    total = F.sum("value").over(Window.partitionBy("metric"))
    return (
        grouped.agg(expr("double(count(*)) AS value"))
        .withColumn("pct", round_half_even(percent("value", total), 1))
        .filter("subject IS NOT NULL")
        .sortWithinPartitions("metric", desc("value"), "subject")
    )


def run_expectation_suite(
    raw_df: DataFrame,
    processed_df: DataFrame,
    year_range: tuple[int, int] = PLAUSIBLE_YEARS,
    regions: Sequence[str] = KNOWN_REGIONS,
) -> DataFrame:
    """Count violations per layer and rule. A null in a checked column counts as a violation.

    Raises ``SchemaError`` if the processed table lacks its calendar or flag columns.
    """
    require_columns(
        processed_df,
        schema.get_column_types(*schema.CALENDAR, "has_discount", "is_top_revenue"),
    )
    common_rules = {
        "positive_price": expr("price > 0"),
        "positive_revenue": expr("total_revenue > 0"),
        "discount_range": expr(cleaning.in_range("discount_percent")),
        "rating_range": expr(cleaning.in_range("rating")),
        "category_stripped": col("product_category") == strip("product_category"),
        "critical_not_null": expr(
            " AND ".join(f"{c} IS NOT NULL" for c in cleaning.CRITICAL_COLUMNS)
        ),
        "known_region": col("customer_region").isin(*regions),
    }
    derived_column_rules = {
        "valid_quarter": col("quarter").isin(*QUARTER_NAMES),
        "positive_unit_revenue": expr("revenue_per_unit > 0"),
        "discount_amount_formula": expr(
            "abs(price * discount_percent / 100 - discount_amount) < 0.01"
        ),
        "price_segment_not_null": expr("price_segment IS NOT NULL"),
        "year_range": col("year").between(*year_range),
    }
    layers = {
        "raw": (raw_df, common_rules),
        "processed": (processed_df, common_rules | derived_column_rules),
    }
    return union_all(
        evaluate_rules(df, rules).select(lit(layer).alias("layer"), "*")
        for layer, (df, rules) in layers.items()
    )


def evaluate_rules(orders: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return ``violations`` and ``passed`` for order id uniqueness and each ``rule: condition``."""
    count_exprs = {
        (name,): _count_violations(condition) for name, condition in rules.items()
    }
    results = [
        count_duplicates(orders, "order_id").selectExpr(
            "'unique_order_id' AS rule", "surplus AS violations"
        ),
        aggregate_to_rows(
            cleaning.nan_to_null(orders), count_exprs, ["rule", "violations"]
        ),
    ]
    return union_all(results).withColumn("passed", expr("violations = 0"))


def require_columns(df: DataFrame, expected_types: schema.Columns) -> None:
    """Raise ``SchemaError`` if any expected column is missing or has a different data type."""
    actual_types = dict(df.dtypes)
    mismatches = {
        name: dtype
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    }
    if mismatches:
        raise SchemaError(
            f"missing or mistyped columns: expected {schema.to_ddl(mismatches)}"
        )


def _shape_metrics(df: DataFrame) -> dict[tuple[str, str], Column]:
    return {
        ("rows", WHOLE_TABLE): count("*"),
        ("columns", WHOLE_TABLE): lit(len(df.columns)).cast("bigint"),
    }


def _count_violations(condition: Column) -> Column:
    return count_if(~condition.eqNullSafe(True))

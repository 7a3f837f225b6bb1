"""Streaming data quality monitoring of incoming rows, to detect a degrading source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, window

from ordermill.plans import cleaning
from ordermill.sources.batch_table import BatchTable
from ordermill.sources.keyed_tables import InsertOnlyTable
from ordermill.streaming.job import StreamJob

#: SQL predicate for each defect, evaluated on raw rows after NaN is replaced with null.
DEFECT_CONDITIONS = {
    "missing_critical": " OR ".join(
        f"{column} IS NULL" for column in cleaning.CRITICAL_COLUMNS
    ),
    "negative_price": "(price < 0) IS TRUE",
    "negative_revenue": "(total_revenue < 0) IS TRUE",
    "bad_rating": f"({cleaning.in_range('rating')}) IS NOT TRUE",
    "bad_discount": f"({cleaning.in_range('discount_percent')}) IS NOT TRUE",
}

WINDOW_LENGTH, WINDOW_STEP = "24 hours", "6 hours"

#: A window raises an alert when its bad-row rate exceeds 1 / ALERT_RATE_DENOMINATOR.
ALERT_RATE_DENOMINATOR = 5

_COUNT_COLUMNS = ("row_count", *DEFECT_CONDITIONS, "bad_rows")


class QualityMonitor(StreamJob):
    """Counts defects in deduplicated feed rows over sliding windows of ``extracted_at``.

    Windows never close, so a file that arrives days late still updates the windows it belongs to.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        flags_schema = {"row_no": "bigint", "extracted_at": "timestamp_ntz"}
        flags_schema |= dict.fromkeys(DEFECT_CONDITIONS, "boolean")
        self._checked = InsertOnlyTable(
            spark, f"{job_dir}/checked_rows", flags_schema, ["row_no"]
        )
        windows_schema = dict.fromkeys(["window_start", "window_end"], "timestamp_ntz")
        windows_schema |= {
            **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
            "alert": "boolean",
        }
        self.windows = BatchTable(spark, f"{job_dir}/windows", windows_schema)

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        flags = {name: expr(condition) for name, condition in DEFECT_CONDITIONS.items()}
        flagged_df = cleaning.nan_to_null(batch_df).withColumns(flags)
        inserted_df = self._checked.insert(
            batch_id, cleaning.deduplicate_feed(flagged_df)
        )
        windows_df = (
            _window_counts(inserted_df)
            .unionByName(self.windows.read().drop("alert"))
            .groupBy("window_start", "window_end")
            .agg(*(expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS))
        )
        alert = expr(f"bad_rows * {ALERT_RATE_DENOMINATOR} > row_count")
        self.windows.replace(batch_id, windows_df.withColumn("alert", alert))

    def result(self) -> DataFrame:
        """Return the counts and alert flag for each window, most recent first."""
        return self.windows.read().orderBy(desc("window_start"))


def _window_counts(flagged_df: DataFrame) -> DataFrame:
    """Return partial counts per window, pre-aggregating by step to avoid exploding every row."""
    steps_df = flagged_df.groupBy(
        window("extracted_at", WINDOW_STEP)["start"].alias("step")
    ).agg(
        expr("count(*) AS row_count"),
        *(expr(f"count_if({name}) AS {name}") for name in DEFECT_CONDITIONS),
        expr(f"count_if({' OR '.join(DEFECT_CONDITIONS)}) AS bad_rows"),
    )
    return steps_df.withColumn(
        "window", window("step", WINDOW_LENGTH, WINDOW_STEP)
    ).selectExpr(
        "window.start AS window_start", "window.end AS window_end", *_COUNT_COLUMNS
    )

"""Data quality reports for the senders of CSV order files, built from a table of file lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    expr,
    min_by,
    row_number,
    transform,
)

from ordermill import schema
from ordermill.functions import csv_fields
from ordermill.operators.joins import attach
from ordermill.operators.ordering import with_running_totals
from ordermill.runtime.scratch import materialize
from ordermill.sources.order_files import parse_lines

#: Lines are numbered within blocks of 2**16 consecutive ids, so no file has to fit in one task.
_LINE_BLOCK_EXPR = "shiftright(line_id, 16)"


def build_reject_report(file_lines: DataFrame) -> DataFrame:
    """Return each line that cannot be loaded, with its line number and rejection reason.

    Line numbers start at 1 in each file and include header and empty lines. A file's first line
    is its header and is never rejected.
    """
    lines = file_lines.withColumn("block", expr(_LINE_BLOCK_EXPR))
    block_counts = lines.groupBy("file_name", "block").count()
    block_offsets = with_running_totals(
        block_counts, ["block"], {"lines_so_far": col("count")}, within=["file_name"]
    ).selectExpr("file_name", "block", "lines_so_far - count AS lines_before")

    block_window = Window.partitionBy("file_name", "block").orderBy("line_id")
    numbered = parse_lines(lines).withColumn(
        "position", row_number().over(block_window)
    )
    return (
        numbered.filter("reason IS NOT NULL")
        .join(block_offsets, ["file_name", "block"])
        .withColumn("line_no", expr("lines_before + position"))
        .filter("line_no > 1")
        .select(*schema.REJECTED_LINE)
    )


def profile_schema(file_lines: DataFrame) -> DataFrame:
    """Count values by type per file and column, and compare the inferred and declared types.

    Skips headers (including repeated ones), empty lines and lines that do not parse into at most
    13 fields.
    """
    headers = file_lines.groupBy("file_name").agg(
        min_by("line_text", "line_id").alias("header")
    )
    lines = attach(file_lines, materialize(headers), ["file_name"], spread_by="line_id")
    records = lines.filter("line_text NOT IN ('', header)")

    # Most lines in a file share a type signature, so aggregate before exploding by column.
    type_signature = transform(
        csv_fields.fields(col("line_text")), csv_fields.value_kind
    )
    valid_line_count = count_if(array_size("shape") <= len(schema.ORDER)).alias("lines")
    signature_counts = (
        records.withColumn("shape", type_signature)
        .groupBy("file_name", "shape")
        .agg(valid_line_count)
    )
    column_specs = ", ".join(
        repr((position, *column))
        for position, column in enumerate(schema.ORDER.items())
    )
    field_types = (
        signature_counts.filter("lines > 0")
        .selectExpr(
            "*",
            f"inline(array({column_specs})) AS (position, column_name, declared_type)",
        )
        .withColumn("kind", expr("nvl(get(shape, position), 'null')"))
    )
    profile = field_types.groupBy("file_name", "column_name", "declared_type").agg(
        *(
            expr(f"sum(if(kind = '{kind}', lines, 0)) AS {kind}_values")
            for kind in ("null", "integer", "decimal", "text")
        )
    )
    inferred_type = expr("""
        CASE WHEN text_values > 0 OR integer_values + decimal_values = 0 THEN 'string'
             WHEN decimal_values > 0 THEN 'double'
             ELSE 'bigint'
        END
        """)
    return profile.withColumns(
        {
            "inferred_type": inferred_type,
            "as_declared": inferred_type == col("declared_type"),
        }
    ).drop("declared_type")

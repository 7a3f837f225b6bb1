"""Helpers for building and reshaping report DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def constant_rows(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame from an inline ``VALUES`` table, which needs no Python worker."""
    values = ", ".join(
        f"({', '.join(map(_sql_literal, row, columns.values()))})" for row in rows
    )
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS constants({', '.join(columns)})"
    )


def aggregate_to_rows(
    df: DataFrame,
    aggregates: Mapping[tuple[str, ...], Column],
    output_columns: Sequence[str],
) -> DataFrame:
    """Compute all aggregates in one scan and return one row for each: its labels, then its value.

    ``output_columns`` names the resulting columns. The rows are returned even for empty input.
    """
    wide_df = df.agg(
        *(value.alias(f"_{i}") for i, value in enumerate(aggregates.values()))
    )
    stack_args = [
        arg
        for i, labels in enumerate(aggregates)
        for arg in (*(_sql_literal(label, "string") for label in labels), f"_{i}")
    ]
    return wide_df.select(
        expr(f"stack({len(aggregates)}, {', '.join(stack_args)})").alias(
            *output_columns
        )
    )


def _sql_literal(value: object, kind: str) -> str:
    if value is None:
        return f"CAST(NULL AS {kind})"
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"CAST('{escaped}' AS {kind})"

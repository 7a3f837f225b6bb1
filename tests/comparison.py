"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

INPUT_TABLES = ("raw_orders", "order_feed", "order_file_lines", "dashboard_views")

#: These are sums of rounded quotients or differences, so they are compared with a tolerance.
APPROX_COLUMNS = {
    "correlation",
    "amount_at_stake",
    "volume_effect",
    "price_effect",
    "discount_effect",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Only ``APPROX_COLUMNS`` may be inexact."""
    assert actual.column_names == expected.column_names
    type_mismatches = [
        (actual_field.name, actual_field.type, expected_field.type)
        for actual_field, expected_field in zip(
            actual.schema, expected.schema, strict=True
        )
        if actual_field.type.id != expected_field.type.id
    ]
    assert not type_mismatches, type_mismatches
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            diffs = {
                k: (v, expected_row[k])
                for k, v in actual_row.items()
                if not _values_match(k, v, expected_row[k])
            }
            assert not diffs, f"{diffs} in {actual_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(column: str, actual: object, expected: object) -> bool:
    if column in APPROX_COLUMNS and None not in (actual, expected):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected

"""Builders for small test inputs. All test orders are synthetic."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ordermill import schema
from ordermill.plans import cleaning, features

VALID_ORDER = {
    "order_date": "2023-05-17",
    "product_id": 1,
    "product_category": "Tea",
    "price": 10.0,
    "discount_percent": 0.0,
    "quantity_sold": 1,
    "customer_region": "Europe",
    "payment_method": "Card",
    "rating": 4.0,
    "review_count": 5,
    "discounted_price": 10.0,
    "total_revenue": 10.0,
    "extracted_at": datetime(2024, 1, 1),
    "source_file": "shop.csv",
}

HEADER = ",".join(schema.ORDER)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}

_INPUT_TABLES = {
    "raw_orders": schema.RAW,
    "order_feed": schema.RAW,
    "order_file_lines": schema.FILE_LINES,
    "dashboard_views": schema.DASHBOARD_VIEW,
}


def make_arrow_table(columns: schema.Columns, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given schema. Missing values become null."""
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(spark: SparkSession, columns: schema.Columns, rows: Iterable) -> DataFrame:
    """Build a DataFrame from tuples or dicts."""
    records = (
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    )
    return spark.createDataFrame(
        make_arrow_table(columns, records), schema.to_ddl(columns)
    )


def make_raw_rows(*overrides: Mapping, first_row_no: int = 1) -> list[dict]:
    """Build one raw order per override dict, with valid defaults and sequential row/order IDs."""
    return [
        {"row_no": row_no, "order_id": row_no, **VALID_ORDER, **override}
        for row_no, override in enumerate(overrides, first_row_no)
    ]


def make_raw_df(
    spark: SparkSession, *overrides: Mapping, first_row_no: int = 1
) -> DataFrame:
    """Return the output of ``make_raw_rows`` as a DataFrame."""
    return make_df(
        spark, schema.RAW, make_raw_rows(*overrides, first_row_no=first_row_no)
    )


def orders(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build cleaned orders from ``make_raw_rows``, with all features except quantile segments."""
    clean_df = cleaning.clean_orders(make_raw_df(spark, *overrides))
    return features.with_fixed_segments(
        features.with_pricing(features.with_calendar(clean_df))
    )


def make_csv_line(order_id: object, **overrides: object) -> str:
    """Format a valid order as a CSV line. Overrides are written verbatim, without escaping."""
    order = {"order_id": order_id, **VALID_ORDER, **overrides}
    return ",".join(str(order[name]) for name in schema.ORDER)


def write_csv(path: Path, *lines: str, ending: str = "\n") -> None:
    """Write a CSV order file with a header followed by the given lines."""
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(line + ending for line in (HEADER, *lines)).encode())


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write the input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, columns in _INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect rows in DataFrame order as tuples, or as scalars if there is only one column."""
    collected = rows.select(*columns or ["*"]).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in collected]


def collect_in_row_order(rows: DataFrame, *columns: str) -> list:
    """Collect rows like ``values``, ordered by ``row_no``."""
    return values(rows.orderBy("row_no"), *columns)


def physical_plan(rows: DataFrame) -> str:
    """Return the full physical plan as a string."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .treeString(True, False, 1000, False, False)
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Override session config for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)

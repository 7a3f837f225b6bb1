"""A directory of Parquet tables and their CSV exports."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import desc

from ordermill import schema
from ordermill.runtime import filesystem

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    # This defaults to the NUL character, which would then be dropped from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

#: Multiline CSV files are not splittable, so cap the number of records per file.
_MAX_CSV_RECORDS = 1_000_000

#: Higher compression levels are much slower and save little extra space.
_GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}

#: Zstandard produces much smaller tables than Snappy, Spark's default.
_TABLE_CODEC = "zstd"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


class MissingTableError(LookupError):
    """Raised when a table was never written or its last write did not complete."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. In ``order_by``, a leading ``-`` sorts that column descending."""

    name: str
    columns: schema.Columns
    order_by: tuple[str, ...] = ()

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort ``df`` by the table's ``order_by`` columns, if any."""
        sort_keys = [
            desc(key[1:]) if key.startswith("-") else key for key in self.order_by
        ]
        return df.orderBy(*sort_keys) if sort_keys else df

    def widened_for(self, df: DataFrame) -> "Table":
        """Return this table definition with any extra columns of ``df`` appended to its schema."""
        extra_cols = {
            name: dtype for name, dtype in df.dtypes if name not in self.columns
        }
        return (
            Table(self.name, {**self.columns, **extra_cols}, self.order_by)
            if extra_cols
            else self
        )


class Warehouse:
    """Stores tables in ``<root>/tables/<name>`` and their exports in ``<root>/exports/<name>``.

    Nothing else under the root is modified. With ``compress_exports``, exports are written as
    ``.csv.gz`` files, since plain CSV is much larger than the tables. Reads handle both formats.
    """

    def __init__(self, spark: SparkSession, root: str, compress_exports: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self._compression = _GZIP if compress_exports else {}

    def table_path(self, table: Table) -> str:
        """Return the directory of a table's Parquet files."""
        return f"{self.root}/tables/{table.name}"

    def export_path(self, table: Table) -> str:
        """Return the directory of a table's CSV files."""
        return f"{self.root}/exports/{table.name}"

    def has(self, table: Table) -> bool:
        """Return whether the table exists and its last write completed."""
        return self._is_complete(self.table_path(table))

    def version(self, table: Table) -> str:
        """Return the table's version ID. It is stored with the data, so an overwrite resets it."""
        path = f"{self._complete(self.table_path(table))}/_version"
        if not filesystem.exists(self.spark, path):
            filesystem.publish_text(self.spark, path, uuid.uuid4().hex)
        return filesystem.read_text(self.spark, path)

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table with its declared columns from ``df`` and return the stored table.

        Uses Zstandard compression unless the session configures a Parquet codec.
        """
        codec = self.spark.conf.get(_CODEC_SETTING, _TABLE_CODEC)
        writer = _overwrite_writer(df.selectExpr(*_quote_columns(table)))
        writer.parquet(self.table_path(table), compression=codec)
        return self.read(table)

    def read(self, table: Table) -> DataFrame:
        """Read a table. An incomplete write raises an error rather than returning partial data."""
        path = self._complete(self.table_path(table))
        return self.spark.read.schema(schema.to_ddl(table.columns)).parquet(path)

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read a table with the schema inferred from its files, including undeclared columns."""
        return self.spark.read.parquet(self._complete(self.table_path(table)))

    def export(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table's CSV export. Nulls and empty strings both become empty fields.

        Each part file has a header, and reading the files in name order preserves the row order.
        """
        writer = _overwrite_writer(
            table.in_order(df.selectExpr(*_quote_columns(table)))
        )
        writer = writer.options(
            **_CSV_DIALECT, emptyValue="", maxRecordsPerFile=_MAX_CSV_RECORDS
        )
        writer.options(**self._compression).csv(self.export_path(table))

    def read_export(self, table: Table) -> DataFrame:
        """Read a CSV export with the table's schema, failing on a bad header or malformed value.

        Only empty fields are read as null; strings such as ``NA`` are preserved.
        """
        strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
        reader = self.spark.read.options(**_CSV_DIALECT, **strict_options)
        return reader.schema(schema.to_ddl(table.columns)).csv(
            self._complete(self.export_path(table))
        )

    def _is_complete(self, path: str) -> bool:
        return filesystem.exists(self.spark, f"{path}/_SUCCESS")

    def _complete(self, path: str) -> str:
        if not self._is_complete(path):
            raise MissingTableError(f"{path} is missing or was not written to its end")
        return path


def _quote_columns(table: Table) -> list[str]:
    return [f"`{name}`" for name in table.columns]


def _overwrite_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    return writer.mode("overwrite")

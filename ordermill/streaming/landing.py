"""Streaming jobs that ingest CSV files and feed deliveries into raw tables."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from ordermill import schema
from ordermill.functions.numeric import as_double, exact_sum
from ordermill.operators.reshape import union_all
from ordermill.plans.cleaning import deduplicate_feed
from ordermill.runtime.threads import run_concurrently
from ordermill.sources import order_files, text_files
from ordermill.sources.batch_table import BatchTable
from ordermill.sources.keyed_tables import InsertOnlyTable
from ordermill.streaming.job import StreamJob

#: Interval at which a running extractor polls for hidden files.
_HIDDEN_FILES_SECONDS = 60


class FileExtractor(StreamJob):
    """Ingests each new CSV order file in a drop folder exactly once.

    Lines are parsed and rejected as in the batch extract. ``row_no`` increases across batches.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.raw_orders = BatchTable(spark, f"{job_dir}/raw_orders", schema.RAW)
        self.rejected_lines = BatchTable(
            spark, f"{job_dir}/rejected_lines", schema.REJECTED_LINE
        )
        self.odd_headers = BatchTable(spark, f"{job_dir}/odd_headers", schema.FILE_NAME)
        self._tables = (self.raw_orders, self.rejected_lines, self.odd_headers)
        self._writing = Lock()

    def watch(self, drop_folder: str, interval: str | None = None) -> None:
        """Watch a drop folder. Spark skips hidden files, so each is ingested as its own batch."""
        query = self.start(text_files.stream_lines(self.spark, drop_folder), interval)
        try:
            terminated = False
            while not terminated:
                terminated = query.awaitTermination(_HIDDEN_FILES_SECONDS)
                for path in text_files.hidden_files(self.spark, drop_folder):
                    if not all(table.has(path) for table in self._tables):
                        self.process(
                            path, text_files.read_hidden_files(self.spark, [path])
                        )
        finally:
            query.stop()

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        with self._writing, order_files.landing(
            batch_df, after_row=self._last_row_no()
        ) as output_dfs:
            outputs = dict(zip(self._tables, output_dfs, strict=True))
            run_concurrently(
                self.spark,
                lambda table: table.append(batch_id, outputs[table]),
                outputs,
            )

    def result(self) -> DataFrame:
        """Summarize ingested rows, rejected lines, distinct orders and raw revenue per file."""
        lines_df = union_all(
            [
                self.raw_orders.read().select(
                    "source_file", "row_no", "order_id", "total_revenue"
                ),
                self.rejected_lines.read().selectExpr(
                    "file_name AS source_file", "line_no"
                ),
            ]
        )
        return lines_df.groupBy("source_file").agg(
            count("row_no").alias("rows_landed"),
            count("line_no").alias("lines_rejected"),
            count_distinct("order_id").alias("distinct_orders"),
            as_double(exact_sum("total_revenue")).alias("revenue"),
        )

    def _last_row_no(self) -> int:
        for batch_id in self.raw_orders.batches():
            max_row_no = self.raw_orders.read(batch_id).agg(F.max("row_no")).first()[0]
            if max_row_no is not None:
                return max_row_no
        return 0


class FeedIngestor(StreamJob):
    """Ingests each feed row exactly once and unchanged, despite duplicate or late deliveries."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.raw_orders = InsertOnlyTable(
            spark, f"{job_dir}/raw_orders", schema.RAW, ["row_no"]
        )

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        self.raw_orders.insert(batch_id, deduplicate_feed(batch_df))

    def result(self) -> DataFrame:
        """Summarize row count, ``row_no`` range, latest extract time and units per source file."""
        return (
            self.raw_orders.read()
            .groupBy("source_file")
            .agg(
                count("*").alias("rows_landed"),
                F.min("row_no").alias("first_row_no"),
                F.max("row_no").alias("last_row_no"),
                F.max("extracted_at").alias("last_extracted_at"),
                F.sum("quantity_sold").alias("units"),
            )
        )

"""Base class for streaming jobs.

Duplicates and corrections can arrive months late, and results must still be exact. That rules out
watermarks, and a state store without one would grow without bound. Instead, jobs keep their state
in their own output tables and commit to each once per micro-batch, keyed by batch ID. After a
failure, Spark replays the batch with the same ID and only the missing commits are applied, which
gives exactly-once semantics.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill.sources.drop_folders import stream_feed


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one directory."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.progress = f"{job_dir}/progress"

    @abstractmethod
    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        """Process one micro-batch. Must be idempotent under a full or partial replay."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table, or a summary of it."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint.

        With a trigger ``interval``, such as ``"5 minutes"``, the query keeps running. Otherwise
        it processes the available data and stops.
        """
        writer = stream_df.writeStream.foreachBatch(self._process_by_id)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start(checkpointLocation=self.progress)

    def watch(self, drop_folder: str, interval: str | None = None) -> None:
        """Process deliveries from a drop folder until the job has caught up or is stopped."""
        self.start(stream_feed(self.spark, drop_folder), interval).awaitTermination()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process the data that has arrived since the last run, blocking until done."""
        self.start(stream_df).awaitTermination()

    def _process_by_id(self, batch_df: DataFrame, batch_id: int) -> None:
        # If the checkpoint is lost, batch IDs restart at 0 under a new query ID. Prefix them with
        # the query ID so those batches are not skipped as already committed.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.process(f"{query_id}:{batch_id}", batch_df)

"""Streaming sources for landing directories. Files must arrive atomically, by rename or upload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ordermill import schema


def watch(spark: SparkSession, max_bytes: int | None = None) -> DataStreamReader:
    """Return a stream reader that processes each new file once, regardless of its age.

    Each micro-batch contains all pending files, or the oldest files up to ``max_bytes`` if set.
    """
    # Without recursiveFileLookup, a file name such as orders[1].csv makes Spark read every other
    # file in the same batch twice.
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def stream_feed(
    spark: SparkSession, input_dir: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream raw orders from Parquet files arriving in a directory or its subdirectories.

    Set ``max_bytes`` only if file modification times follow ``row_no`` order. Otherwise a delivery
    can be split so that an order's later row lands in an earlier micro-batch than its first row.
    Jobs that keep the first row per order then fail, unless their ``FeedRules`` allow arrival order.
    """
    return watch(spark, max_bytes).schema(schema.to_ddl(schema.RAW)).parquet(input_dir)

"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordermill.runtime.filesystem import locate

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory set in ``spark.checkpoint.dir`` or on the Spark context.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ordermill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Create a unique directory in shared scratch storage, deleted when the application exits."""
    path = f"{get_checkpoint_dir(spark)}/ordermill-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint so it can be reused without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame in a temporary Parquet table for the duration of a ``with`` block.

    Unlike a checkpoint, the table supports column pruning and is deleted on exit, which matters
    for wide rows and long-running streams.
    """
    spark = rows.sparkSession
    path = f"{get_checkpoint_dir(spark)}/ordermill-staged-{uuid.uuid4().hex}"
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        fs, hadoop_path = locate(spark, path)
        fs.delete(hadoop_path, True)

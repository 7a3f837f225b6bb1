"""Spark session creation and tuning. None of these settings affect query results."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

from ordermill.runtime import filesystem

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single load or micro-batch generates more classes than Spark's default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

#: Target bytes per task. Orders take over 10x as much space in memory as in Parquet files.
TASK_BYTES = 16 * 2**20
_SHUFFLE_EXPANSION_FACTOR = 4
_MAX_PARTITIONS = 20_000
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session.

    A recommended setting applies only if it is not already set by ``settings``, ``spark-submit``
    or the installation's defaults.
    """
    settings = dict(settings or {})
    # Settings passed to spark-submit are visible only after the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(settings.items())))
    conf = SparkConf()
    defaults = {
        key: value
        for key, value in RECOMMENDED_SETTINGS.items()
        if not conf.contains(key)
    }
    return (
        SparkSession.builder.appName("ordermill")
        .config(map=defaults | settings)
        .getOrCreate()
    )


def tune_partitioning(spark: SparkSession, path: str) -> None:
    """Scale scan and shuffle partition counts with the input size to keep task size bounded.

    Plans are evaluated lazily, so the settings are left on the session. They only ever reduce
    partition size, and adaptive query execution coalesces the partitions of small shuffles.
    """
    input_bytes = filesystem.size(spark, path) if filesystem.exists(spark, path) else 0
    if input_bytes <= TASK_BYTES:
        return
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for setting in _PARTITION_SIZE_SETTINGS:
        if parse_bytes(spark.conf.get(setting)) > TASK_BYTES:
            spark.conf.set(setting, TASK_BYTES)
    num_partitions = min(
        input_bytes * _SHUFFLE_EXPANSION_FACTOR // TASK_BYTES, _MAX_PARTITIONS
    )
    if num_partitions > spark._jconf.numShufflePartitions():
        spark.conf.set(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", num_partitions
        )

"""Loaders for the corpus tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Load ``doc_id`` and a 0/1 ``label`` (``quality`` or ``toxic``) for the labelled documents."""
    df = spark.read.parquet(f"{data_dir}/labels.parquet")
    return df.select("doc_id", df[label_column].alias("label"))


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items to exclude from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the embedding vectors: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawled web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")

"""Helpers to materialize narrow results, join them back to wide rows, and take bounded samples."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    first,
    lit,
    pmod,
    xxhash64,
)

from ordermill.operators.joins import attach, fits_broadcast, size_in_bytes
from ordermill.runtime.scratch import new_folder

_HASH_RANGE = 2**62


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> dict[str, Column]:
    """Return the document join key. It includes the text hash, so ids may be duplicated or null."""
    return {
        "doc_id": col("doc_id").cast("long"),
        "text_hash": xxhash64(text_or_empty()),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is longer than any in ``df``, so it cannot collide."""
    return "_" * max(map(len, df.columns)) + "work"


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = f"{new_folder(spark, 'corpus')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_results(
    df: DataFrame,
    results_df: DataFrame,
    on: Mapping[str, Column],
    salt_by: Column | None = None,
    size_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``results_df``, which must have one row per key, onto ``df``.

    ``on`` maps each join key in ``results_df`` to an expression over ``df``. The join is null-safe,
    and column names in ``df`` cannot make it ambiguous. The results are broadcast if ``size_bytes``
    is small enough. The size is measured when omitted, so the results should be materialized. For
    skewed keys, ``salt_by`` supplies a value used to distribute a key's rows across tasks.
    """
    result_cols = [name for name in results_df.columns if name not in on]
    alias_to_name = {f"_given_{i}": name for i, name in enumerate(df.columns)}
    salt = lit(0) if salt_by is None else xxhash64(salt_by)
    keyed_df = df.select("*", *on.values(), salt).toDF(*alias_to_name, *on, "_spread")
    size_bytes = size_in_bytes(results_df) if size_bytes is None else size_bytes

    if salt_by is not None or fits_broadcast(df.sparkSession, size_bytes):
        joined_df = attach(keyed_df, results_df, list(on), "_spread", size_bytes)
    else:
        renamed_df = results_df.withColumnsRenamed(
            {key: f"_result_{key}" for key in on}
        )
        joined_df = keyed_df.join(
            renamed_df, [expr(f"{key} <=> _result_{key}") for key in on], "left"
        )
    input_cols = [
        col(alias).alias(name)
        for alias, name in alias_to_name.items()
        if name.lower() not in result_cols
    ]
    return joined_df.select(*input_cols, *result_cols)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by hashing ``key``."""
    sample_hash = pmod(xxhash64(key, lit("sample")), lit(_HASH_RANGE))
    # Pre-filter so that, with many tasks, each one does not send its own top ``max_rows`` rows.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(sample_hash <= int(fraction * _HASH_RANGE))
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text_hash``, ``text`` and ``label`` for up to ``max_rows`` sampled labelled ids.

    Labels with a null ``doc_id`` or ``label`` are dropped. Texts are deduplicated and their labels
    averaged. Only the sampled texts are shuffled.
    """
    valid_labels_df = labels.select("doc_id", col("label").cast("double")).dropna()
    mean_labels_df = materialize_to_scratch(
        valid_labels_df.groupBy("doc_id").agg(avg("label").alias("label"))
    )
    sample_df = broadcast(bounded_sample(mean_labels_df, "doc_id", max_rows))
    texts_df = documents.select("doc_id", text_or_empty().alias("text")).join(
        sample_df, "doc_id"
    )
    return texts_df.groupBy(xxhash64("text").alias("text_hash")).agg(
        first("text").alias("text"), avg("label").alias("label")
    )

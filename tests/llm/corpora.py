"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

#: Column names that the operators use internally, and names that need special handling in Spark.
CONFLICTING_COLUMNS = (
    *(
        "text_hash",
        "label",
        "score",
        "fingerprint",
        "size",
        "rows",
        "count",
        "rank",
        "start",
    ),
    *(
        "blob",
        "rule_versions",
        "pii",
        "entity",
        "Copy",
        "verdict",
        "spelling",
        "shard",
        "a.b c",
    ),
    *("_salt", "_spread", "_hash", "_given_0"),
)

#: Null and empty texts, a duplicate row, an id shared by two texts, and a null id.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "twice over 😀 Ünïcode"),
    (9004, "twice over 😀 Ünïcode"),
    (9005, "one id"),
    (9005, "and two quite different texts for it"),
    (None, "no id at all"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) pairs, with conflicting columns added."""
    return with_conflicting_columns(
        make_df(spark, {"doc_id": "bigint", "text": "string"}, rows).repartition(3)
    )


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (id, label) pairs, where the label is 0 or 1."""
    return make_df(spark, {"doc_id": "bigint", "label": "int"}, rows)


def generate_text(rng: random.Random, word_count: int) -> str:
    """Generate a text of nonsense words, of which a few are common and most are rare."""
    syllables = [
        "ba",
        "do",
        "fen",
        "gi",
        "lum",
        "mö",
        "nar",
        "pe",
        "ris",
        "tu",
        "vek",
        "zo",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as tuples, without Spark."""
    rows = pq.read_table(
        Path(data_dir, f"{name}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def per_class_accuracy(
    scored_df: DataFrame, true_labels: dict[int, int]
) -> tuple[float, float]:
    """Return the accuracy on held-out documents for label 1 and label 0, in that order."""
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored_df.filter("held_out").collect()
        if true_labels.get(row.doc_id) is not None
    ]
    return tuple(
        outcomes.count((label, label)) / sum(actual == label for actual, _ in outcomes)
        for label in (1, 0)
    )

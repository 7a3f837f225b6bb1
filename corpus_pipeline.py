"""Five-stage pipeline that builds a training mix from raw documents.

Each stage consumes the previous stage's output, which is materialized as Parquet in between. All
stages except the last preserve their input columns.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ordermill.llm import datasets, decontamination, mixing, pii, simhash, toxicity
from ordermill.llm.queries import SCORE_THRESHOLD, SOURCE_WEIGHTS
from ordermill.llm.rows import materialize_to_scratch
from ordermill.runtime.session import get_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``docs`` and the labels in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are kept or dropped together.
    """
    model = toxicity.fit_toxicity_model(docs, datasets.labels(spark, sf_dir, "toxic"))
    return toxicity.drop_toxic(docs, model, SCORE_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null and empty texts form a single group. Exact duplicate rows are also deduplicated.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``.

    The whole document is dropped because the remaining text may contain the answer. Null and empty
    texts are kept. Duplicate rows are kept or dropped together.
    """
    overlaps = decontamination.find_overlaps(
        docs, datasets.load_benchmark(spark, sf_dir)
    )
    return decontamination.drop_contaminated(docs, overlaps)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and identifying terms, then recompute ``n_chars``.

    All rows are preserved, including duplicates. Null text stays null.
    """
    return pii.redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights.

    Each document appears up to three times, numbered by ``copy``. A null source is treated as its
    own source, and null text counts as zero words.
    """
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.weight_round_robin(SOURCE_WEIGHTS))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = datasets.load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "data_dir", help="the folder of the documents, labels and benchmark"
    )
    parser.add_argument("output", help="write the mix to this new Parquet folder")
    options = parser.parse_args()
    run(get_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()

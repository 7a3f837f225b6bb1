"""Queries that run each operator on a full table. Each takes ``(spark, data_dir)``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ordermill.llm import (
    datasets,
    decontamination,
    mixing,
    nearest,
    pii,
    quality,
    secret_scan,
    simhash,
    toxicity,
    url_filter,
)
from ordermill.runtime.scratch import new_folder

#: Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

#: Minimum score at which a classifier predicts label 1.
SCORE_THRESHOLD = 0.3

URL_RULES = (
    url_filter.UrlRule("allow", "com", "/"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = datasets.load_embeddings(spark, data_dir)
    neighbours = nearest.find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    )
    return neighbours.orderBy("query_id", "rank")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of four folds from training."""
    documents = datasets.load_documents(spark, data_dir)
    held_out = _assign_fold(4) == 2
    labels = datasets.labels(spark, data_dir, "toxic").filter(~held_out)
    model = toxicity.fit_toxicity_model(documents, labels)
    return _build_score_report(toxicity.with_toxicity_score(documents, model), held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds from training."""
    documents = datasets.load_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    labels = datasets.labels(spark, data_dir, "quality").filter(~held_out)
    forest = quality.fit_quality_model(documents, labels)
    return _build_score_report(quality.with_quality_score(documents, forest), held_out)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to lexical URL features."""
    classified = url_filter.classify_urls(
        datasets.load_pages(spark, data_dir), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, starting from an empty ledger."""
    ledger = secret_scan.BlobLedger(spark, f"{new_folder(spark, 'secrets')}/ledger")
    findings = ledger.scan(datasets.load_documents(spark, data_dir))
    return _build_span_report(
        findings, "findings", [rule.kind for rule in secret_scan.BASE_RULES]
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate component."""
    components = simhash.find_near_duplicates(datasets.load_documents(spark, data_dir))
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return components.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap a benchmark passage, and which items match."""
    overlaps = decontamination.find_overlaps(
        datasets.load_documents(spark, data_dir),
        datasets.load_benchmark(spark, data_dir),
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document and the terms that could re-identify it."""
    findings = pii.with_pii_spans(datasets.load_documents(spark, data_dir))
    return _build_span_report(
        findings, "pii", [detector.kind for detector in pii.DETECTORS]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for a corpus-sized mix."""
    plan = mixing.plan_mix(
        datasets.load_documents(spark, data_dir),
        mixing.weight_round_robin(SOURCE_WEIGHTS),
    )
    sampled_words = col("size") * col("rows") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _build_score_report(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _build_span_report(
    findings: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Report per-document counts by base kind, a digest of those spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col(spans_col)).alias("spans"),
    )

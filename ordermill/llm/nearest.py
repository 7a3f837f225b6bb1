"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Vectors are hash-partitioned by id into shards and queries into blocks, both of bounded size, so
clusters of similar vectors do not cause skew. Each task indexes one shard's binary codes, retrieves
the candidates within a Hamming radius for each query in one block, and reranks them by exact score.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    zeroifnull,
)

from ordermill.llm.binary_codes import CODE_BITS, Encoder, MultiIndex
from ordermill.llm.rows import bounded_sample, materialize_to_scratch

#: Maximum number of sampled vectors used as queries to calibrate the radius.
_MAX_CALIBRATION_QUERIES = 256

#: Shards of this size are not worth splitting further just to increase parallelism.
_SMALL_SHARD_ROWS = 8192

_VALUE_BYTES = 8


@dataclass(frozen=True)
class SearchSettings:
    """Target recall and memory limits for the search.

    The encoder and radius are fitted on at most ``sample_rows`` vectors. A task holds up to about
    ``max_bytes`` of vectors, plus the same amount for queries and their results.
    """

    recall: float = 0.97
    sample_rows: int = 8192
    max_bytes: int = 2**26


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each query, or all if there are fewer.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, the exact inner product in double precision. Ties go to the smaller
    id, and a query never matches the vector with its own id.

    A row is dropped if its id is null, or its vector is null, zero, or has a null or non-finite
    component. Rows are deduplicated by id, keeping the lexicographically smallest vector. Short
    vectors are zero-padded. Other columns are ignored. The result is empty if either input is.
    """
    vectors = _clean_vectors(vectors)
    queries = _clean_vectors(queries)
    norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    shape_aggs = count("*"), zeroifnull(F.max(size("embedding")))
    vector_count, vector_dim, max_norm = vectors.agg(*shape_aggs, F.max(norm)).first()
    query_count, query_dim = queries.agg(*shape_aggs).first()
    dim = max(vector_dim, query_dim)

    encoder = radius = None
    if vector_count:
        sample_df = bounded_sample(vectors, "vec_id", settings.sample_rows)
        _, sample = _to_matrix(sample_df.toArrow(), dim)
        encoder = Encoder.fit(sample, max_norm)
        radius = _radius_for_recall(encoder, sample, k, settings.recall)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(
            encoder, radius, k, *_to_matrix(shard, dim), *_to_matrix(block, dim)
        )

    # All vectors are replicated for each block, so add parallelism through shards, not blocks.
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_shards = vector_count * dim * _VALUE_BYTES // settings.max_bytes + 1
    num_shards = max(
        min_shards, min(math.ceil(vector_count / _SMALL_SHARD_ROWS), num_partitions)
    )
    num_blocks = query_count * (dim + 3 * k) * _VALUE_BYTES // settings.max_bytes + 1
    vector_shards = vectors.select(
        "*",
        _hash_partition_id(num_shards).alias("shard"),
        _explode_partition_ids(num_blocks).alias("block"),
    )
    query_blocks = queries.select(
        "*",
        _explode_partition_ids(num_shards).alias("shard"),
        _hash_partition_id(num_blocks).alias("block"),
    )
    candidates = (
        vector_shards.groupBy("shard", "block")
        .cogroup(query_blocks.groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    non_zero = exists("embedding", lambda x: x != 0)
    valid_df = (
        df.select(col("vec_id").cast("long"), "embedding")
        .dropna()
        .filter(finite & non_zero)
    )
    return materialize_to_scratch(
        valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(F.hash("vec_id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a zero-padded float64 matrix."""
    table = table.sort_by("vec_id")
    embeddings = table["embedding"].combine_chunks()
    matrix = np.zeros((len(table), dim))
    matrix[np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten()
    )
    return table["vec_id"].to_numpy(), matrix


def _radius_for_recall(
    encoder: Encoder, sample: np.ndarray, k: int, recall: float
) -> int:
    """Return the smallest Hamming radius that achieves the target recall on the sample.

    Neighbours in the full dataset are closer than in the sample, so the estimate is conservative.
    """
    codes = encoder.encode(sample)
    queries = sample[:: math.ceil(len(sample) / _MAX_CALIBRATION_QUERIES)]
    distances = []
    for query, code in zip(queries, encoder.encode_queries(queries), strict=True):
        candidates = np.flatnonzero((sample != query).any(axis=1))
        nearest = candidates[np.argsort(-(sample @ query)[candidates])[:k]]
        distances.extend(np.bitwise_count(codes[nearest] ^ code))
    return (
        int(np.quantile(distances, recall, method="higher")) if distances else CODE_BITS
    )


def _search_shard(
    encoder: Encoder,
    radius: int,
    k: int,
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
) -> pa.Table:
    """Return a shard's top ``k`` per query, widening the radius if there are too few candidates."""
    results = {"query_id": [ids[:0]], "vec_id": [ids[:0]], "score": [np.empty(0)]}
    if len(ids) and len(query_ids):
        index = MultiIndex(encoder.encode(vectors))
        codes = encoder.encode_queries(queries)
        for query_id, query, code in zip(query_ids, queries, codes, strict=True):
            for search_radius in range(radius, CODE_BITS + 1):
                candidates = index.within(code, search_radius)
                candidates = candidates[ids[candidates] != query_id]
                if len(candidates) >= k:
                    break
            top_k, scores = _rerank(
                vectors.take(candidates, axis=0), query, k, encoder.max_norm
            )
            results["query_id"].append(np.full(len(top_k), query_id))
            results["vec_id"].append(ids[candidates[top_k]])
            results["score"].append(scores)
    return pa.table({name: np.concatenate(parts) for name, parts in results.items()})


def _rerank(
    vectors: np.ndarray, query: np.ndarray, k: int, max_norm: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top ``k`` vectors, breaking ties by lowest index.

    A matrix product may round identical rows differently, so it is only used to select candidates.
    Their final scores are then summed from left to right.
    """
    approx_scores = vectors @ query
    threshold = (
        np.partition(approx_scores, -k)[-k] if len(approx_scores) > k else -np.inf
    )
    candidates = np.flatnonzero(
        approx_scores >= threshold - 1e-12 * max_norm * np.linalg.norm(query)
    )
    scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
    top_k = np.argsort(-scores, kind="stable")[:k]
    return candidates[top_k], scores[top_k]

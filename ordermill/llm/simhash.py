"""Near-duplicate detection using SimHash fingerprints bucketed by Golay-code keys.

Fingerprints are deduplicated first. Each distinct fingerprint is then bucketed by its fuzzy keys,
and candidate pairs within a bucket are verified by exact Hamming distance. No matching pair is
missed, and each task emits only enough edges to preserve the connectivity it found.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ordermill.llm import golay
from ordermill.llm.arrays import concat_ranges, run_start_mask
from ordermill.llm.components import connected_components, union_sets
from ordermill.llm.rows import (
    join_results,
    document_key,
    alias_columns,
    materialize_to_scratch,
    temp_column_name,
)
from ordermill.llm.words import WHITESPACE_TOKENIZER, TokenizedTexts, apply_text_udf

SEED = 42

#: Above this many fingerprints, in-bucket comparisons cost over four times as much as the keys.
_SHORT_KEY_MAX_FINGERPRINTS = 10**9

#: Approximate number of fingerprints sampled per block when estimating bucket sizes.
_SAMPLED_PER_BLOCK = 16

_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in
    the XXH64 of more than half the shingles, counting duplicates, so a tie gives 0. A text with
    fewer than ``shingle_words`` words is one shingle. Null or wordless text has fingerprint 0.
    """
    return apply_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long", text
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected. The component id is the
    smallest ``doc_id`` in the row's connected component, or null if all its ids are null. Texts
    without words get no special handling, so they all fall in one component. Texts are never
    truncated, duplicate rows are preserved, other columns are ignored, and empty input produces
    empty output.
    """
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = materialize_to_scratch(
        documents.select(*alias_columns(document_key()), fingerprint_col)
    )
    groups_df = materialize_to_scratch(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    roots_df = connected_components(
        build_similarity_edges(groups_df.select("fingerprint"), max_distance)
    )

    duplicates_df = materialize_to_scratch(
        join_results(groups_df, roots_df, {"node": col("fingerprint")})
        .filter("n > 1 OR root IS NOT NULL")
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    min_ids_df = materialize_to_scratch(
        duplicates_df.groupBy("root").agg(F.min("first").alias("component_id"))
    )
    members_df = join_results(
        duplicates_df, min_ids_df, {"root": col("root")}, col("fingerprint")
    )
    component_ids_df = materialize_to_scratch(
        members_df.select("fingerprint", "component_id")
    )
    joined_df = join_results(
        fingerprints_df,
        component_ids_df,
        {"fingerprint": col("fingerprint")},
        col("doc_id"),
    )
    return joined_df.withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each component, with its columns unchanged.

    Rows with the same id and text are deduplicated.
    """
    join_keys = document_key()
    components_df = find_near_duplicates(documents, shingle_words, max_distance)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    duplicates_df = materialize_to_scratch(
        components_df.groupBy(*join_keys, is_canonical.alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    drop_flag = temp_column_name(documents)
    to_drop_df = duplicates_df.filter("NOT stays").select(
        *join_keys, lit(True).alias(drop_flag)
    )
    canonical_df = (
        join_results(documents, to_drop_df, join_keys)
        .filter(col(drop_flag).isNull())
        .drop(drop_flag)
    )
    return (
        canonical_df
        if duplicates_df.filter("stays").isEmpty()
        else canonical_df.dropDuplicates(["doc_id", "text"])
    )


def build_similarity_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    block_size: int = 2048,
    segments_per_key: int | None = None,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all pairs within ``max_distance``.

    The fingerprints must be distinct and materialized. Buckets larger than about ``block_size`` are
    split into blocks, and each pair of blocks forms a tile that can be processed independently.
    ``block_size`` and ``segments_per_key`` affect only performance.
    """
    if segments_per_key is None:
        segments_per_key = (
            2 if fingerprints_df.count() <= _SHORT_KEY_MAX_FINGERPRINTS else 3
        )
    key_plans = golay.build_key_plans(max_distance, segments_per_key)

    def generate_key_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            keys, row_indices = golay.generate_fuzzy_keys(fingerprints, key_plans)
            yield pa.record_batch(
                {"key": keys, "fingerprint": fingerprints[row_indices]}
            )

    def explode_keys(df: DataFrame) -> DataFrame:
        return df.mapInArrow(generate_key_batches, "key long, fingerprint long")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile_ids, fingerprints in _rebatch_by_tile(batches):
            yield pa.record_batch(
                _find_spanning_edges(tile_ids, fingerprints, max_distance), ["a", "b"]
            )

    sample_stride = max(block_size // _SAMPLED_PER_BLOCK, 1)
    sample_df = fingerprints_df.filter(
        pmod(F.hash("fingerprint"), lit(sample_stride)) == 0
    )
    estimated_blocks = ceil(count("*") * sample_stride / block_size).alias("blocks")
    hot_keys_df = materialize_to_scratch(
        explode_keys(sample_df)
        .groupBy("key")
        .agg(estimated_blocks)
        .filter("blocks > 1")
    )

    # The input is small, but each fingerprint expands to dozens of rows, so repartition first.
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets_df = explode_keys(
        fingerprints_df.repartition(num_partitions, "fingerprint")
    )
    num_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    other_block_id = col("other")
    tile_id = xxhash64(
        "key", least(block_id, other_block_id), greatest(block_id, other_block_id)
    )
    tiled_df = (
        join_results(buckets_df, hot_keys_df, {"key": col("key")}, col("fingerprint"))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .select(tile_id.alias("tile"), "fingerprint")
    )
    sorted_df = tiled_df.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return sorted_df.mapInArrow(verify_candidates, "a long, b long")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    tokenized = TokenizedTexts(texts, WHITESPACE_TOKENIZER)
    normalized, offsets = tokenized.single_spaced()
    first_words, lengths, text_indices = tokenized.windows(shingle_words)
    starts = offsets[first_words]
    ends = offsets[first_words + lengths] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [
            digest(normalized[start:end], SEED)
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ],
        "<u8",
    )

    # Building a histogram per byte takes eight passes, whereas counting each bit would take 64.
    bin_offsets = text_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted tile ids and fingerprints so that no tile is split across batches."""
    tile_ids = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        tile_ids = np.append(tile_ids, batch["tile"].to_numpy())
        fingerprints = np.append(fingerprints, batch["fingerprint"].to_numpy())
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        yield tile_ids[:last_tile_start], fingerprints[:last_tile_start]
        tile_ids = tile_ids[last_tile_start:]
        fingerprints = fingerprints[last_tile_start:]
    yield tile_ids, fingerprints


def _find_spanning_edges(
    tile_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Verify the pairs in each tile and return edges from fingerprints to their component roots."""
    tile_starts = np.flatnonzero(run_start_mask(tile_ids))
    tile_sizes = np.diff(tile_starts, append=len(tile_ids))
    # Sort the largest tiles first, so the tiles that have pairs at a given offset form a prefix.
    # Comparisons across tile boundaries are harmless because every edge is verified.
    order = np.argsort(-tile_sizes, kind="stable")
    tile_sizes = tile_sizes[order]
    fingerprints = fingerprints[concat_ranges(tile_starts[order], tile_sizes)].view(
        np.uint64
    )
    offsets = np.arange(1, tile_sizes.max(initial=0))
    prefix_ends = np.cumsum(tile_sizes)[np.searchsorted(-tile_sizes, -offsets) - 1]

    roots = np.arange(len(fingerprints))
    for offset, end in zip(offsets, prefix_ends, strict=True):
        distances = np.bitwise_count(
            fingerprints[: end - offset] ^ fingerprints[offset:end]
        )
        match_indices = np.flatnonzero(distances <= max_distance)
        roots = union_sets(roots, match_indices, match_indices + offset)
    is_non_root = fingerprints != fingerprints[roots]
    return [
        fingerprints[is_non_root].view(np.int64),
        fingerprints[roots[is_non_root]].view(np.int64),
    ]

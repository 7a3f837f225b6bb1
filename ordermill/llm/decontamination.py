"""Detect benchmark contamination in training documents, using one FM-index per shard.

Each task splits its documents into shards, indexes each shard's words, runs a backward search for
every benchmark window (word n-gram), and locates the matches. Document text is never shuffled.
Matching is exact because words are not hashed.
"""

from collections.abc import Iterator
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    collect_set,
    flatten,
    length,
    lit,
    sort_array,
)

from ordermill.llm import spans
from ordermill.llm.arrays import count_pairs, concat_ranges
from ordermill.llm.fm_index import FmIndex
from ordermill.llm.rows import (
    join_results,
    document_key,
    alias_columns,
    materialize_to_scratch,
    temp_column_name,
)
from ordermill.llm.words import PUNCTUATION_TOKENIZER, TokenizedTexts, map_chunks

#: Separator symbol that stops a match from spanning two documents. Word symbols start above it.
_BORDER = 1


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 2**21,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Find each document's n-gram overlaps with a benchmark of ``item_id`` and ``text``.

    Words are runs of ASCII letters and digits and of non-ASCII characters, with A to Z lower-cased.
    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.

    Returns one row per ``doc_id`` and ``text_hash``, so duplicates are reported once. Each row has
    ``n_words``; ``n_hit``, the number of words covered by a matching window; the merged
    ``removal_spans`` in code points; and the distinct ``item_ids`` as sorted strings. Null text has
    no words. Items with a null id still match but are not listed. Other columns are ignored. Empty
    input returns no rows, and an empty benchmark matches nothing.

    The benchmark is broadcast in blocks of about ``block_bytes``, each of which takes one pass over
    the documents. A document longer than ``shard_bytes`` gets its own shard. Neither size affects
    the result.
    """
    key = document_key()
    texts = documents.select(*alias_columns(key), "text")
    block_results = [
        _search_shards(texts, _build_windows(items, window_words), shard_bytes)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    ]

    def collect_flat(name: str) -> Column:
        return flatten(collect_set(name))

    combined = (
        reduce(DataFrame.union, block_results)
        .groupBy(*key, "n_words")
        .agg(
            spans.merge_spans(collect_flat("word_spans")).alias("word_spans"),
            spans.merge_spans(collect_flat("removal_spans")).alias("removal_spans"),
            sort_array(array_distinct(array_compact(collect_flat("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    n_hit = aggregate(
        "word_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return combined.withColumn("n_hit", n_hit.cast("long")).drop("word_spans")


def drop_contaminated(documents: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Drop the documents in which ``find_overlaps`` found a match."""
    joined, spans_column = _with_spans(documents, overlaps)
    return joined.filter(col(spans_column).isNull()).drop(spans_column)


def redact_overlaps(
    documents: DataFrame, overlaps: DataFrame, marker: str = "[REMOVED]"
) -> DataFrame:
    """Return all documents, replacing each span found by ``find_overlaps`` with ``marker``.

    A marker that contains a word prevents the surrounding text from joining into a new match.
    """
    joined, spans_column = _with_spans(documents, overlaps)
    redacted = spans.replace_spans(
        col("text"), col(spans_column), lambda span: lit(marker)
    )
    return joined.withColumn("text", redacted).drop(spans_column)


def _with_spans(documents: DataFrame, overlaps: DataFrame) -> tuple[DataFrame, str]:
    join_key = document_key()
    spans_column = temp_column_name(documents)
    hits = overlaps.filter("n_hit > 0").select(
        *join_key, col("removal_spans").alias(spans_column)
    )
    return join_results(documents, materialize_to_scratch(hits), join_key), spans_column


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield items in blocks of about ``block_bytes``. An empty benchmark yields one empty block."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("binary"))
    total_bytes = items.agg(F.sum(length("text"))).first()[0] or 0
    partitioned = items.filter(length("text") > 0).repartition(
        total_bytes // block_bytes + 1
    )
    block, size = [], 0
    for item in partitioned.toLocalIterator():
        if block and size + len(item.text) > block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text)
    yield block


def _build_windows(items: list[Row], window_words: int) -> SimpleNamespace:
    """Build the search windows as ``starts`` and ``lengths`` into the tokenized items."""
    words = TokenizedTexts(
        pa.array([item.text for item in items], pa.large_binary()),
        PUNCTUATION_TOKENIZER,
    )
    starts, lengths, item_indices = words.windows(window_words)
    codes, vocabulary = words.encoded()
    return SimpleNamespace(
        codes=codes,
        vocabulary=vocabulary,
        starts=starts,
        lengths=lengths,
        items=item_indices,
        item_ids=pa.array([item.item_id for item in items], pa.string()),
    )


def _search_shards(
    texts: DataFrame, windows: SimpleNamespace, shard_bytes: int
) -> DataFrame:
    broadcast_windows = texts.sparkSession.sparkContext.broadcast(windows)

    def search(shard: pa.RecordBatch) -> pa.RecordBatch:
        keys = {name: shard[name] for name in ("doc_id", "text_hash")}
        return pa.record_batch(
            keys | _search_shard(shard["text"], broadcast_windows.value)
        )

    spans_type = "array<struct<start int, end int>>"
    schema = (
        "doc_id long, text_hash long, n_words long,"
        f" word_spans {spans_type}, removal_spans {spans_type}, item_ids array<string>"
    )
    results = materialize_to_scratch(map_chunks(texts, search, schema, shard_bytes))
    broadcast_windows.destroy()
    return results


def _search_shard(texts: pa.Array, windows: SimpleNamespace) -> dict[str, pa.Array]:
    words = TokenizedTexts(texts, PUNCTUATION_TOKENIZER)
    codes, vocabulary = words.encoded()
    index = FmIndex(np.insert(codes + _BORDER + 1, words.firsts[1:], _BORDER))

    symbol_lookup = pc.add(pc.index_in(windows.vocabulary, vocabulary), _BORDER + 1)
    symbols = symbol_lookup.fill_null(-1).to_numpy()[windows.codes]
    rows, counts = index.search(symbols, windows.starts, windows.lengths)

    # Deduplicate windows within and across items, so each distinct phrase is located only once.
    matched = np.flatnonzero(counts)
    _, unique_indices, window_to_phrase = np.unique(
        rows[matched] << 32 | windows.lengths[matched],
        return_index=True,
        return_inverse=True,
    )
    phrases = matched[unique_indices]
    positions = index.locate(concat_ranges(rows[phrases], counts[phrases]))
    hit_to_phrase = np.repeat(np.arange(len(phrases)), counts[phrases])
    text_positions = words.firsts + np.arange(len(words.firsts))
    hit_to_text = np.searchsorted(text_positions, positions, side="right") - 1

    hit_starts = positions - hit_to_text
    starts, ends = _merge_spans(
        hit_starts, hit_starts + windows.lengths[phrases][hit_to_phrase]
    )
    span_to_text = np.searchsorted(words.firsts, starts, side="right") - 1
    hit_texts, hit_items = _join_on_phrase(
        (hit_to_phrase, hit_to_text), (window_to_phrase, windows.items[matched])
    )

    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_char_offsets(offsets: np.ndarray) -> np.ndarray:
        return offsets - np.searchsorted(continuation_offsets, offsets)

    def group_by_text(values: pa.Array, text_indices: np.ndarray) -> pa.Array:
        bounds = np.searchsorted(text_indices, range(len(texts) + 1))
        return pa.ListArray.from_arrays(bounds, values)

    def build_span_lists(
        start: np.ndarray, end: np.ndarray, text_starts: np.ndarray
    ) -> pa.Array:
        bounds = [
            (bound - text_starts[span_to_text]).astype(np.int32)
            for bound in (start, end)
        ]
        return group_by_text(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), span_to_text
        )

    byte_offsets = words.starts[starts], words.ends[ends - 1], words.text_starts
    return {
        "n_words": pa.array(words.counts),
        "word_spans": build_span_lists(starts, ends, words.firsts),
        "removal_spans": build_span_lists(*map(to_char_offsets, byte_offsets)),
        "item_ids": group_by_text(windows.item_ids.take(hit_items), hit_texts),
    }


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _join_on_phrase(
    text_matches: tuple[np.ndarray, np.ndarray],
    item_matches: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text, item) pairs that share a phrase."""
    text_phrases, texts, _ = count_pairs(*text_matches)
    item_phrases, items, _ = count_pairs(*item_matches)
    starts = np.searchsorted(item_phrases, text_phrases)
    counts = np.searchsorted(item_phrases, text_phrases, side="right") - starts
    return count_pairs(np.repeat(texts, counts), items[concat_ranges(starts, counts)])[
        :2
    ]

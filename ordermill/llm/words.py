"""Vectorized tokenization of text batches on executors, without a Python object per word."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from ordermill.llm.arrays import concat_ranges

#: Chunks are kept small because intermediate arrays use about 20 times the memory of the text.
CHUNK_BYTES = 2**20


class Tokenizer:
    """A byte translation table that normalizes ASCII word separators and lowercases A to Z."""

    def __init__(self, separators: str):
        self.gap = ord(separators[0])
        self.table = bytes.maketrans(
            (separators + string.ascii_uppercase).encode(),
            (separators[0] * len(separators) + string.ascii_lowercase).encode(),
        )


WHITESPACE_TOKENIZER = Tokenizer(string.whitespace)
LINE_TOKENIZER = Tokenizer("\n\r")
PUNCTUATION_TOKENIZER = Tokenizer(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


class TokenizedTexts:
    """A tokenized batch of texts, with words indexed consecutively across the whole batch.

    ``data`` holds the texts' bytes, each text followed by one separator, and text ``t`` starts at
    ``text_starts[t]``. Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` has ``counts[t]``
    words, starting at word index ``firsts[t]``.
    """

    def __init__(self, texts: pa.Array, tokenizer: Tokenizer):
        self.gap = tokenizer.gap
        joined, self.text_starts = concat_texts(texts, bytes([tokenizer.gap]))
        self.data = np.frombuffer(joined.translate(tokenizer.table), np.uint8)
        self._edges = np.flatnonzero(np.diff(self.data != self.gap, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.firsts = np.searchsorted(self._edges, self.text_starts) // 2
        self.counts = np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the text index of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, length and text index of each ``width``-word sliding window.

        A text with fewer than ``width`` words gives a single window, or none if it has no words.
        """
        widths = np.minimum(self.counts, width)
        window_counts = np.where(widths > 0, self.counts - widths + 1, 0)
        text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        return (
            concat_ranges(self.firsts[:-1], window_counts),
            widths[text_ids],
            text_ids,
        )

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary as bytes."""
        offsets = np.append(self._edges, len(self.data))
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(),
            len(self._edges),
            [None, *map(pa.py_buffer, (offsets, self.data))],
        )
        encoded = words_and_separators.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Concatenate the words, with exactly one separator after each.

        Returns the bytes and an array of word start offsets followed by the total length.
        """
        keep_mask = self.data != self.gap
        keep_mask[self.ends] = True
        return self.data[keep_mask].tobytes(), np.append(
            0, np.cumsum(self.ends - self.starts + 1)
        )


def concat_texts(texts: pa.Array, separator: bytes) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, with ``separator`` after each.

    Returns the bytes and an array of text start offsets followed by the total length.
    """
    parts = [
        (text or b"") + separator for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return b"".join(parts), np.cumsum([0, *map(len, parts)])


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of the batch of at most ``max_bytes``. An oversized text gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = np.append(0, np.cumsum(sizes + 1, dtype=np.int64))
    start = 0
    while start < len(texts):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    func: Callable[[pa.Array], np.ndarray], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to chunks of ``text`` as an Arrow UDF. It must return one number per text."""

    @arrow_udf(return_type)
    def process_chunks(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([func(texts[chunk]) for chunk in iter_chunks(texts)])
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each inferred filter.
    return process_chunks.asNondeterministic()(text)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` to chunks of rows, split by the byte size of ``text``."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[chunk]) for chunk in iter_chunks(batch["text"], max_bytes)
            )

    return df.mapInArrow(process_chunks, schema)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return apply_text_udf(
        lambda texts: TokenizedTexts(texts, WHITESPACE_TOKENIZER).counts, "long", text
    )

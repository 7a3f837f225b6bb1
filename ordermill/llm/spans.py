"""Finding, merging and replacing stretches of text with built-in functions only.

A span is a struct whose ``start`` and ``end`` count code points from 0, the end excluded. No
expression here costs the product of a text's length and its number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

#: Indexing into UTF-8 requires a scan from the start, so long texts are split into chunks.
_PIECE_LENGTH = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return spans of the leftmost non-overlapping matches, with the matched text as ``value``.

    ``pattern`` is a Java regular expression and must not match the empty string.
    """

    def build_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        ends = _prefix_scan(
            segment_lengths,
            lambda current, previous: current + coalesce(previous, lit(0)),
        )
        return when(size(matches) > 0, zip_with(matches, ends, build_span)).otherwise(
            F.array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping ones, keeping the other fields of each group's first span.

    ``start`` must be the first struct field, since it determines the sort order.
    """

    def merge_overlapping(sorted_spans: Column, max_ends: Column) -> Column:
        def mark_group_start(span: Column, i: Column) -> Column:
            return when((i == 0) | (span["start"] >= get(max_ends, i - 1)), i)

        def build_merged_spans(group_starts: Column) -> Column:
            def get_last_index(i: Column) -> Column:
                return coalesce(get(group_starts, i + 1), size(sorted_spans)) - 1

            return transform(
                group_starts,
                lambda first, i: sorted_spans[first].withField(
                    "end", max_ends[get_last_index(i)]
                ),
            )

        return let(
            array_compact(transform(sorted_spans, mark_group_start)), build_merged_spans
        )

    def merge_sorted(sorted_spans: Column) -> Column:
        return let(
            _prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge_overlapping(sorted_spans, max_ends),
        )

    return let(sort_array(spans), merge_sorted)


def extract_substrings(text: Column, starts: Column, ends: Column) -> Column:
    """Return the substring for each pair of start and end offsets. Ends may exceed the text length."""

    def extract_substring(chunks: Column, start: Column, end: Column) -> Column:
        first_chunk, last_chunk = (
            (offset / _PIECE_LENGTH).cast("int") for offset in (start, end)
        )
        enclosing_text = array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        return substring(enclosing_text, start % _PIECE_LENGTH + 1, end - start)

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_PIECE_LENGTH}}}+"), 0),
        lambda chunks: zip_with(
            starts, ends, lambda start, end: extract_substring(chunks, start, end)
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each merged span with ``replacement(span)``. Text without spans is unchanged."""

    def apply_replacements(merged_spans: Column) -> Column:
        starts = concat(F.array(lit(0)), merged_spans["end"])
        ends = concat(merged_spans["start"], F.array(length(text)))
        replacements = transform(merged_spans, lambda span: replacement(span))
        parts = zip_with(
            extract_substrings(text, starts, ends),
            replacements,
            lambda gap, new_text: concat_ws("", gap, new_text),
        )
        return array_join(parts, "")

    return when(size(spans) > 0, let(merge_spans(spans), apply_replacements)).otherwise(
        text
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling. ``combine`` must ignore nulls."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: combine(x, get(acc, i - stride)))

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(steps, array, apply_step)

    return let(values, scan)

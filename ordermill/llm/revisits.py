"""Resolve "not modified" captures in a web archive to their original content.

When a server returns 304, a crawler stores only headers. The content comes from the latest earlier
full response for the same URL, provided that their cache validators match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    least,
    length,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from ordermill.llm.rows import join_results, materialize_to_scratch
from ordermill.llm.warc import canonical_url, header_value
from ordermill.operators.ordering import with_running_totals

#: Header fields that a 304 response may update (RFC 9110, section 15.4.5).
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

#: Conservative estimate of a row's size in bytes, excluding the payload.
_KEY_BYTES = 256


def resolve_revisits(
    records: DataFrame, updatable: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified capture in the output of ``warc.parse_records``.

    These are revisit records with the ``server-not-modified`` profile, and 304 responses.
    The original is the latest strictly earlier, complete 200 response with the same canonical URL.
    Timestamp ties are broken by the highest record id. ``outcome`` is one of:

    - ``verified``: the records share at least one validator, and all shared validators match.
    - ``unverified``: the records have no validator in common.
    - ``mismatch``: a validator differs, so the correct original is missing from the archive.
    - ``no_original``: no original was found, e.g. because the capture's URL or timestamp is null.

    The first two get the original's ``payload``, and its ``headers`` with the ``updatable`` ones
    replaced by the capture's. Both columns are null for other outcomes. Records are deduplicated,
    and payloads are never truncated. Unparseable records and other columns are ignored. Empty input
    produces empty output.

    Captures of a hot URL are spread across tasks to avoid skew. Only metadata goes through the
    as-of join; payloads are joined at the end.
    """
    is_response = col("record_type") == "response"
    is_revisit = (is_response & (col("status") == 304)) | (
        (col("record_type") == "revisit")
        & col("profile").endswith("/server-not-modified")
    )
    has_url_and_time = col("url").isNotNull() & col("captured_at").isNotNull()
    is_full = is_response & (col("status") == 200) & col("complete") & has_url_and_time
    payload_key = struct(
        "record_id", xxhash64("url", "captured_at", "payload").alias("hash")
    )

    metadata = materialize_to_scratch(
        records.filter(is_revisit | is_full).select(
            *(
                "record_id",
                "url",
                "captured_at",
                "refers_to",
                "payload_digest",
                "headers",
            ),
            canonical_url(col("url")).alias("canonical_url"),
            when(is_full, payload_key).alias("payload_key"),
            length("payload").alias("payload_size"),
        )
    )
    joined = _with_originals(metadata.distinct()).withColumn(
        "outcome", _verification_outcome()
    )
    is_resolved = col("outcome").isin("verified", "unverified")
    resolved = joined.select(
        *("record_id", "url", "canonical_url", "captured_at", "outcome"),
        col("original.record_id").alias("original_id"),
        col("original.captured_at").alias("original_captured_at"),
        when(is_resolved, _merge_headers(updatable)).alias("headers"),
        when(is_resolved, col("original.payload_key")).alias("payload_key"),
    )
    payloads = records.filter(is_full).select(
        payload_key.alias("payload_key"), "payload"
    )
    return _with_payloads(
        materialize_to_scratch(resolved),
        payloads,
        metadata.filter("payload_key IS NOT NULL"),
    )


def _with_originals(metadata: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier full response for its URL.

    The join key includes ``generation``, the running count of full responses per URL.
    """
    is_full = col("payload_key").isNotNull()
    order_by = ["captured_at", is_full, "record_id", "payload_key"]
    totals = {"generation": is_full.cast("int")}
    versioned = materialize_to_scratch(
        with_running_totals(metadata, order_by, totals, within=["canonical_url"])
    )

    key = {name: col(name) for name in ("canonical_url", "generation")}
    original = struct(
        "record_id", "captured_at", "payload_digest", "headers", "payload_key"
    )
    originals = versioned.filter(is_full).select(*key, original.alias("original"))
    return join_results(versioned.filter(~is_full), originals, key, col("record_id"))


def _verification_outcome() -> Column:
    def get_validators(prefix: str, record_id_col: str) -> list[Column]:
        headers = col(f"{prefix}headers")
        return [
            # Conditional requests use weak ETag comparison.
            regexp_replace(header_value(headers, "etag"), "^W/", ""),
            header_value(headers, "last-modified"),
            col(f"{prefix}payload_digest"),
            col(record_id_col),
        ]

    expected = get_validators("", "refers_to")
    actual = get_validators("original.", "original.record_id")
    all_match = least(
        *(left == right for left, right in zip(expected, actual, strict=True))
    )
    return (
        when(col("original").isNull(), "no_original")
        .when(all_match.isNull(), "unverified")
        .when(all_match, "verified")
        .otherwise("mismatch")
    )


def _merge_headers(updatable: Sequence[str]) -> Column:
    updates = F.filter(
        coalesce("headers", array()), lambda h: h["name"].isin(*updatable)
    )
    unchanged = F.filter(
        "original.headers", lambda h: ~array_contains(updates["name"], h["name"])
    )
    return concat(unchanged, updates)


def _with_payloads(
    resolved: DataFrame, payloads: DataFrame, response_metadata: DataFrame
) -> DataFrame:
    """Join the payloads, using response metadata to estimate their size and detect duplicates."""
    payload_stats = response_metadata.groupBy("payload_key").agg(
        count("*").alias("copies"), F.max("payload_size").alias("size")
    )
    max_copies, total_bytes = payload_stats.agg(
        F.max("copies"), F.sum(col("size") + _KEY_BYTES)
    ).first()
    if max_copies and max_copies > 1:
        payloads = payloads.dropDuplicates(["payload_key"])
    key = {"payload_key": col("payload_key")}
    return join_results(
        resolved, payloads, key, col("record_id"), total_bytes or 0
    ).drop(*key)

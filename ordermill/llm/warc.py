"""Read and parse web archive (WARC) records, and canonicalize their URLs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_add,
    when,
)

from ordermill.llm.rows import alias_columns

_BLANK_LINE = "\r\n\r\n"
_VERSION_PREFIX = "WARC/1."

_HEADER_LINE_PATTERN = r"\r\n([^\s:]++:[^\r\n]*)"
_URL_PATTERN = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*))?([^?#]*)(?:\?([^#]*))?"

#: Tracking query parameters, which do not affect the content.
_TRACKING_PARAM_PATTERN = "(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw ``record`` bytes from ``.warc`` and ``.warc.gz`` files, one record at a time.

    Files are split wherever a blank line is followed by a version line. A payload containing that
    delimiter is also split, and ``parse_records`` then marks its record as not ``complete``.
    """
    fragments = spark.read.text(path, lineSep=_BLANK_LINE + _VERSION_PREFIX)
    fragment = col("value")
    missing_prefix = when(fragment.startswith(_VERSION_PREFIX), "").otherwise(
        _VERSION_PREFIX
    )
    return fragments.select(
        concat(missing_prefix, fragment).cast("binary").alias("record")
    )


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse each ``record`` into columns. Missing or malformed fields are null.

    ``headers`` lists the HTTP headers in order, with lowercase names. ``payload`` is the unmodified
    HTTP body. A record is ``complete`` if it covers its declared ``Content-Length`` and is not
    marked as truncated.
    """
    record = col("record").cast("binary")

    def up_to_blank_line(occurrence: int) -> Column:
        return substring_index(record.cast("string"), _BLANK_LINE, occurrence).cast(
            "binary"
        )

    def unfold_headers(headers: Column) -> Column:
        return regexp_replace(
            make_valid_utf8(headers.cast("string")), r"\r\n[ \t]+", " "
        )

    with_offsets = raw_records.select(
        record.alias("record"),
        (length(up_to_blank_line(1)) + len(_BLANK_LINE)).alias("block_start"),
        (length(up_to_blank_line(2)) + len(_BLANK_LINE)).alias("payload_start"),
    )
    block_start = col("block_start")
    payload_start = col("payload_start")
    with_headers = with_offsets.withColumns(
        {
            "warc": unfold_headers(substring("record", 1, block_start)),
            "http": unfold_headers(
                substring("record", block_start + 1, payload_start - block_start)
            ),
        }
    )

    def get_warc_field(name: str) -> Column:
        value = regexp_extract("warc", rf"\r\n(?i){name}:[ \t]*([^\r\n]*)", 1)
        return nullif(btrim(value, lit(" <>")), lit(""))

    def parse_header(line: Column) -> Column:
        parts = split(line, ":", 2)
        name = lower(parts[0])
        value = btrim(parts[1], lit(" \t"))
        return struct(name.alias("name"), value.alias("value"))

    block_end = try_add(block_start, get_warc_field("Content-Length").try_cast("int"))
    has_full_block = coalesce(length("record") >= block_end, lit(False))
    fields = {
        "record_id": get_warc_field("WARC-Record-ID"),
        "record_type": lower(get_warc_field("WARC-Type")),
        "url": get_warc_field("WARC-Target-URI"),
        "captured_at": get_warc_field("WARC-Date").try_cast("timestamp"),
        "profile": get_warc_field("WARC-Profile"),
        "refers_to": get_warc_field("WARC-Refers-To"),
        "payload_digest": get_warc_field("WARC-Payload-Digest"),
        "complete": has_full_block & get_warc_field("WARC-Truncated").isNull(),
        "status": regexp_extract("http", r"^HTTP/\S+ +(\d{3})", 1).try_cast("int"),
        "headers": transform(
            regexp_extract_all("http", lit(_HEADER_LINE_PATTERN)), parse_header
        ),
        "payload": substring("record", payload_start + 1, block_end - payload_start),
    }
    return with_headers.select(alias_columns(fields))


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header with the given lowercase name, or null if absent."""
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL, dropping parts that do not identify the resource. Nulls are preserved.

    The scheme and host are lowercased. User info, default port, fragment and tracking parameters
    are removed. An empty path becomes ``/``, and the remaining query parameters are sorted.
    """
    scheme, host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = regexp_replace(
        lower(concat(scheme, lit("://"), host)),
        "^(?:(http:.*):80|(https:.*):443)$",
        "$1$2",
    )
    parameters = F.filter(
        split(query, "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    sorted_query = concat(lit("?"), array_join(sort_array(parameters), "&"))
    normalized_path = regexp_replace(path, "^$", "/")
    return concat(origin, normalized_path, regexp_replace(sorted_query, r"^\?$", ""))

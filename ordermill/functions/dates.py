"""Date and time expressions that are independent of the session time zone and locale."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    get,
    lit,
    try_to_timestamp,
    unix_micros,
    weekday,
    when,
)

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
QUARTER_NAMES = ("Q1", "Q2", "Q3", "Q4")

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_VALID_MICROS_RANGE = (-62_135_596_800 * 10**6, 253_402_300_799 * 10**6)
_SEPARATORS = " -/:.,"


def parse_date(column: str, patterns: Sequence[str] = ()) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if invalid. Date values pass through.

    With ``patterns``, the result is the date part of ``parse_timestamp``.
    """
    text = col(column).cast("string")
    iso_date = when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    return coalesce(
        iso_date,
        *(_parse_with_pattern(text, pattern).cast("date") for pattern in patterns),
    )


def parse_timestamp(column: str, patterns: Sequence[str] = ()) -> Column:
    """Parse a ``timestamp_ntz`` from an ISO date or any of ``patterns``; null if none match.

    Patterns are Spark datetime patterns without a time zone, such as ``dd/MM/yyyy HH:mm``. The
    first one that matches the entire string is used. Dates without a time default to midnight.
    """
    fallbacks = (
        _parse_with_pattern(col(column).cast("string"), pattern) for pattern in patterns
    )
    return coalesce(parse_date(column).cast("timestamp_ntz"), *fallbacks)


def month_name(date_col: Column | str) -> Column:
    """Return the month name, ``January`` to ``December``."""
    return _lookup_name(MONTH_NAMES, F.month(date_col))


def day_name(date_col: Column | str) -> Column:
    """Return the weekday name, ``Monday`` to ``Sunday``."""
    return _lookup_name(DAY_NAMES, weekday(date_col) + 1)


def quarter_name(date_col: Column | str) -> Column:
    """Return the quarter name, ``Q1`` to ``Q4``."""
    return _lookup_name(QUARTER_NAMES, F.quarter(date_col))


def is_weekend(date_col: Column | str) -> Column:
    """Return true if the date is a Saturday or Sunday."""
    return weekday(date_col) >= DAY_NAMES.index("Saturday")


def month_label(year: str, month: str) -> Column:
    """Build an axis label such as ``2022-03``."""
    return expr(f"{year} || '-' || lpad({month}, 2, '0')")


def quarter_label(year: str, quarter: str) -> Column:
    """Build an axis label such as ``2022 Q1``."""
    return expr(f"{year} || ' ' || {quarter}")


def utc_timestamp(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` (default: now) as a ``timestamp_ntz`` literal in UTC.

    A naive ``timestamp`` is assumed to be in UTC already.
    """
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def _parse_with_pattern(text: Column, pattern: str) -> Column:
    # Parse as UTC to avoid DST gaps in the session time zone.
    parsed_ts = try_to_timestamp(concat(text, lit("|Z")), lit(f"{pattern}|X"))
    # Use an array filter because a plain range predicate would re-parse the string for each bound.
    in_range = F.filter(
        array(unix_micros(parsed_ts)),
        lambda micros: micros.between(*_VALID_MICROS_RANGE),
    )
    epoch_offset = get(in_range, 0) * expr("INTERVAL '0.000001' SECOND")
    # Parse failures throw an expensive exception, so skip strings missing a required separator.
    separators = [char for char in pattern.partition("[")[0] if char in _SEPARATORS]
    has_separators = reduce(
        and_, map(text.contains, dict.fromkeys(separators)), lit(True)
    )
    return when(has_separators, lit("1970-01-01").cast("timestamp_ntz") + epoch_offset)


def _lookup_name(names: tuple[str, ...], position: Column) -> Column:
    return element_at(lit(list(names)), position)

"""String cleaning and formatting expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, expr, format_string, lit, when

from ordermill.functions.numeric import round_half_even

#: Unicode whitespace and the separators U+001C to U+001F. Excludes the zero-width space.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces.

    Trimming by character set is slow, so strings that start and end with visible ASCII skip it.
    """
    boundary_checks = (
        f"substr(binary(`{column}`), {pos}, 1) BETWEEN X'21' AND X'7E'"
        for pos in (1, -1)
    )
    is_trimmed = expr(" AND ".join(boundary_checks))
    text = col(column)
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def format_millions(amount: Column) -> Column:
    """Format an amount in millions of dollars for a chart label, such as ``$0.25M``."""
    return format_string("$%.2fM", round_half_even(amount / 1e6))

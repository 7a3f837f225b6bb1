"""Numeric expressions whose results do not depend on row order, partitioning or ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, rint, try_divide

#: Result type of an exact sum, which can be re-aggregated, stored and subtracted without drift.
EXACT_DECIMAL_TYPE = "decimal(38,12)"

#: Error message for overflow. Queries fail rather than skip a value or return a wrong result.
OVERFLOW_MESSAGE = "too large to total; the orders hold an absurd amount or quantity"


def exact_sum(value: str) -> Column:
    """Sum a double column (or SQL expression) with decimal precision.

    A floating-point sum varies with row order, enough to shift a rounded mean by a cent. Casting
    every row to decimal fixes that but is about five times slower. Instead, each value is split
    into whole units, millionths and a remainder in units of 1e-12. These integers sum exactly in
    any order and are converted to decimal once per group.

    The result is exact for values below 1e9 with up to six decimal places, provided the total stays
    below 9e15. Beyond that it is as accurate as a sum of doubles, with a per-value error of at most
    5e-13 or the value's last digit. Returns null if there are no values. Totals that overflow the
    decimal (1e24 and above, including infinity) fail with ``OVERFLOW_MESSAGE``.
    """
    whole = f"rint({value})"
    micros = f"rint(({value}) * 1e6)"
    remainder = f"if(abs({value}) < 1e9, ({value}) - {micros} / 1e6, 0)"
    return expr(f"""
        CAST(
            {checked_cast(f"sum({whole})", "DECIMAL(24, 0)")}
            + sum(try_cast({micros} - {whole} * 1e6 AS BIGINT)) * 0.000001
            + sum(try_cast(rint({remainder} * 1e12) AS BIGINT)) * 0.000000000001
        AS {EXACT_DECIMAL_TYPE})
        """)


def bigint_sum_sql(value: str) -> str:
    """Build SQL that sums a bigint column into a ``decimal(38,0)`` to avoid overflow.

    The high and low bits are summed separately to avoid a per-row decimal cast.
    """
    high = f"sum({value} >> 31)"
    low = f"sum({value} & {2**31 - 1})"
    return f"CAST(CAST({high} AS DECIMAL(20, 0)) * {2**31} + {low} AS DECIMAL(38, 0))"


def checked_cast(value: str, data_type: str) -> str:
    """Build a SQL cast that fails with ``OVERFLOW_MESSAGE`` if the value overflows the type."""
    error_sql = f"raise_error(concat({value}, ' is {OVERFLOW_MESSAGE}'))"
    return f"coalesce(try_cast({value} AS {data_type}), if({value} IS NULL, NULL, {error_sql}))"


def weighted_mean(value: str, weight: str) -> Column:
    """Compute the frequency-weighted mean."""
    return expr(f"try_divide(sum({value} * {weight}), sum({weight}))")


def weighted_stddev(value: str, weight: str) -> Column:
    """Compute the frequency-weighted sample standard deviation.

    Returns null for fewer than two observations. Uses Spark's running co-moments to avoid the
    catastrophic cancellation of the naive sum-of-squares formula.
    """
    mean = f"sum({value} * {weight}) / sum({weight})"
    sum_squares = (
        f"regr_sxy({value} * {weight}, {value}) - {mean} * regr_sxy({weight}, {value})"
    )
    return expr(f"sqrt(try_divide(greatest({sum_squares}, 0), sum({weight}) - 1))")


def as_double(value: Column | str) -> Column:
    """Cast a column, given as a Column or by name, to double."""
    return (
        expr(f"double(`{value}`)") if isinstance(value, str) else value.cast("double")
    )


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round half to even on the scaled double, matching NumPy and pandas.

    Spark's ``round`` and ``bround`` use the decimal representation instead, so they round 1.015 to
    1.02 where this returns 1.01.
    """
    scale = float(10**digits)
    return rint(value * scale) / scale


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or null."""
    return try_divide(as_double(numerator), as_double(denominator))


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole``."""
    return ratio(part, whole) * 100


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """Compute percentage growth from the ratio of two values; exactly 0 if they are equal."""
    return (ratio(current, previous) - 1) * 100


def change_pct(current: Column | str, previous: Column | str) -> Column:
    """Compute percentage change from the difference of two values, as the dashboard defines it."""
    return percent(as_double(current) - as_double(previous), previous)

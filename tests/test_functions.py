"""Tests comparing column expressions with their plain Python equivalents."""

import csv
import math
import random
import re
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql.functions import col, lit

from ordermill.functions import dates, numeric, text
from ordermill.functions.bands import assign_band
from tests.builders import make_df, settings, values

few_large_examples = hypothesis_settings(
    max_examples=8, deadline=None, derandomize=True
)


def apply(spark, data_type, inputs, expression):
    return values(
        make_df(spark, {"x": data_type}, [(x,) for x in inputs]).select(expression)
    )


def test_round_half_even_operates_on_scaled_double(spark):
    rounded = apply(
        spark,
        "double",
        [0.125, 0.545, 0.575, 1.015, None],
        numeric.round_half_even(col("x")),
    )
    assert rounded == [0.12, 0.55, 0.57, 1.01, None]


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(spark, partitions):
    rng = random.Random(partitions)
    amounts = [Decimal(rng.randrange(-(10**15), 10**15)) / 10**6 for _ in range(1000)]
    amounts += [Decimal("0.1")] * 1000
    df = make_df(spark, {"x": "double"}, [(float(x),) for x in amounts]).repartition(
        partitions
    )
    assert values(df.agg(numeric.exact_sum("x"))) == [sum(amounts)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.0000005, 1.0000005, 1e-9], Decimal("1.000001001")),
        ([4e15, 0.01], Decimal("4000000000000000.01")),
        ([None, 2.5], Decimal("2.5")),
        ([None], None),
    ],
)
def test_exact_sum_handles_precision_limits_and_nulls(spark, ansi, amounts, total):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, "double", amounts, numeric.exact_sum("x")) == [total]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("amount", [1e24, 1e300, math.inf])
def test_exact_sum_raises_on_decimal_overflow(spark, ansi, amount):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match=numeric.OVERFLOW_MESSAGE):
            apply(spark, "double", [amount, 1e9], numeric.exact_sum("x"))


def test_exact_sum_handles_many_very_large_amounts(spark):
    large_amount = next(
        x for x in (digits * 1e18 for digits in range(1111, 9999)) if x * 1e6 / 1e6 != x
    )
    [total] = apply(spark, "double", [large_amount] * 100, numeric.exact_sum("x"))
    assert float(total) == pytest.approx(large_amount * 100, rel=1e-12)


def test_weighted_stddev_is_numerically_stable_for_large_values(spark):
    counts_df = make_df(
        spark, {"x": "double", "n": "bigint"}, [(1e9, 3), (1e9 + 1, 2), (1e9 + 5, 1)]
    )
    assert values(counts_df.agg(numeric.weighted_stddev("x", "n"))) == [
        pytest.approx(1.9407902)
    ]
    assert values(counts_df.filter("n = 1").agg(numeric.weighted_stddev("x", "n"))) == [
        None
    ]


def test_growth_pct_is_null_for_zero_denominator(spark):
    assert apply(spark, "double", [0.0, 4.0], numeric.growth_pct(lit(5), "x")) == [
        None,
        25.0,
    ]


@few_large_examples
@given(
    strategies.lists(
        strategies.text(text.WHITE_SPACE + "a~é\u200b\x00\U0001f4da", max_size=5),
        min_size=50,
    )
)
def test_strip_matches_python_strip(spark, texts):
    assert apply(spark, "string", texts, text.strip("x")) == [
        value.strip() for value in texts
    ]


def test_formats_amounts_in_millions(spark):
    formatted = apply(
        spark,
        "double",
        [250_000.0, 125_000.0, 1234.5e6],
        text.format_millions(col("x")),
    )
    assert formatted == ["$0.25M", "$0.12M", "$1234.50M"]


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid_dates = [
        "2023-02-29",
        "2023-2-1",
        "2023-02-01 ",
        "2023-02-01\n",
        "2023-02-01T00",
        "0000-01-01",
    ]
    invalid_dates += ["31/12/2022", "+2023-02-01", "２０２３-02-01", "2023", "", None]
    parsed = apply(
        spark, "string", ["2024-02-29", *invalid_dates], dates.parse_date("x")
    )
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_utc_timestamp_ignores_session_time_zone(spark):
    noon = datetime(2024, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    converted, now = values(
        spark.range(1).select(dates.utc_timestamp(noon), dates.utc_timestamp())
    )[0]
    assert converted == datetime(2024, 1, 1, 10)
    assert abs(datetime.now(UTC) - now.replace(tzinfo=UTC)) < timedelta(minutes=5)


def test_bands_include_upper_bound_and_allow_duplicate_bounds(spark):
    labels = apply(
        spark,
        "double",
        [1.0, 1.5, 2.0, 2.5, None],
        assign_band("x", {"a": 1, "b": 1, "c": 2}),
    )
    assert labels == ["a", "c", "c", None, None]


def test_parse_timestamp_handles_fractional_seconds_optional_sections_and_year_range(
    spark,
):
    patterns = ["dd/MM/yyyy[ HH:mm]", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "yyyyMMdd"]
    expected = {
        "01/01/0001": datetime(1, 1, 1),
        "31/12/9999 23:59": datetime(9999, 12, 31, 23, 59),
        "1969-12-31T23:59:59.999999": datetime(1969, 12, 31, 23, 59, 59, 999_999),
        "20240229": datetime(2024, 2, 29),
        **dict.fromkeys(["31/12/0000", "30/02/2023", "31.12.2022", ""]),
    }
    parsed = apply(
        spark, "string", expected, dates.parse_timestamp("x", patterns).cast("string")
    )
    assert parsed == [timestamp and str(timestamp) for timestamp in expected.values()]

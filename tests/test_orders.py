"""Tests for cleaning, features and marts against hand-computed expected values."""

import math
from datetime import date

import pandas as pd
import pytest

from ordermill import schema
from ordermill.functions.dates import parse_timestamp
from ordermill.plans import audits, cleaning, exploration, features, marts
from ordermill.queries import inputs
from ordermill.sources import datasets
from tests.builders import collect_in_row_order, orders, make_raw_df, values
from tests.comparison import assert_same_table

#: One defect per row, with the expected rejection reason and column.
DEFECT_CASES = [
    ({"order_date": None}, "missing_value", "order_date"),
    ({"product_category": None}, "missing_value", "product_category"),
    ({"price": math.nan}, "missing_value", "price"),
    ({"total_revenue": None, "price": -1.0}, "missing_value", "total_revenue"),
    ({"quantity_sold": None}, "missing_value", "quantity_sold"),
    ({"price": 0.0}, "not_positive", "price"),
    ({"total_revenue": -3.0}, "not_positive", "total_revenue"),
    ({"quantity_sold": 0}, "not_positive", "quantity_sold"),
    ({"discount_percent": 100.5}, "out_of_range", "discount_percent"),
    ({"discount_percent": None}, "out_of_range", "discount_percent"),
    ({"rating": -0.1}, "out_of_range", "rating"),
    ({"rating": math.nan, "order_date": "soon"}, "out_of_range", "rating"),
    ({"order_date": "2023-02-30"}, "bad_date", "order_date"),
]


def make_sale(order_date, revenue, **overrides):
    return {"order_date": order_date, "total_revenue": revenue, **overrides}


def test_invalid_rows_are_rejected_with_reason_and_column(spark):
    boundary_rows = [
        {"discount_percent": 100.0, "rating": 0.0},
        {"rating": 5.0, "product_category": " "},
    ]
    raw_df = make_raw_df(
        spark, *boundary_rows, *(overrides for overrides, _, _ in DEFECT_CASES)
    )
    assert collect_in_row_order(cleaning.clean_orders(raw_df), "row_no") == [1, 2]
    actual = collect_in_row_order(
        audits.get_rejected_rows(raw_df), "reason", "column_name"
    )
    assert actual == [case[1:] for case in DEFECT_CASES]


def test_deduplication_picks_first_row_even_if_invalid(spark):
    raw_df = make_raw_df(
        spark,
        {"order_id": 1, "price": 1.0},
        {"order_id": 1, "price": 2.0},
        {"order_id": 2, "price": -3.0},
        {"order_id": 2, "price": 4.0},
        {"order_id": None, "price": 5.0},
        {"order_id": None, "price": 5.0},
    ).orderBy("price", ascending=False)
    assert collect_in_row_order(cleaning.clean_orders(raw_df), "row_no", "price") == [
        (1, 1.0),
        (5, 5.0),
    ]
    assert values(audits.build_cleaning_audit(raw_df)) == [(6, 3, 1, 2, 4)]
    conflicts_df = audits.find_duplicate_conflicts(raw_df).orderBy("first_row_no")
    assert values(conflicts_df, "order_id", "versions", "lost") == [
        (1, 2, False),
        (2, 2, True),
        (None, 1, False),
    ]


def test_labels_are_trimmed_but_otherwise_unchanged(spark):
    raw_df = make_raw_df(
        spark,
        {
            "product_category": "\xa0Green  tea\r\n",
            "customer_region": "\t",
            "payment_method": None,
        },
    )
    assert values(cleaning.clean_orders(raw_df), *schema.LABEL_COLUMNS) == [
        ("Green  tea", "", None)
    ]


def test_extra_date_formats_are_opt_in(spark):
    date_strings = [
        "2023-01-02",
        "03/04/2023",
        "2023-05-06 23:59:00",
        "31/02/2023",
        None,
    ]
    raw_df = make_raw_df(spark, *({"order_date": text} for text in date_strings))
    patterns = ["dd/MM/yyyy", "yyyy-MM-dd HH:mm:ss", "yyyy-dd-MM"]
    expected = [date(2023, 1, 2), date(2023, 4, 3), date(2023, 5, 6), None, None]
    assert (
        collect_in_row_order(cleaning.validate(raw_df, patterns), "order_date")
        == expected
    )
    assert (
        collect_in_row_order(cleaning.clean_orders(raw_df), "order_date")
        == expected[:1]
    )


def test_timestamp_parsing_is_strict_and_timezone_naive(spark):
    cases = {
        "2023-09-24 03:00:00": "2023-09-24 03:00:00",
        "01/01/0001": "0001-01-01 00:00:00",
        "1582-10-10 00:00:01": "1582-10-10 00:00:01",
        "9999-12-31 23:59:59": "9999-12-31 23:59:59",
        **dict.fromkeys(
            ["01/01/0000", "3/4/2023", " 03/04/2023", "03/04/2023\n", "03/04/23"]
        ),
        **dict.fromkeys(
            ["2023-01-05 24:00:00", "2023-01-05 10:00", "2023-01-05 10:00:00.5"]
        ),
    }
    raw_df = make_raw_df(spark, *({"order_date": text} for text in cases))
    timestamp_col = parse_timestamp(
        "order_date", ["dd/MM/yyyy", "yyyy-MM-dd HH:mm:ss"]
    ).cast("string")
    assert collect_in_row_order(
        raw_df.withColumn("moment", timestamp_col), "moment"
    ) == list(cases.values())


def test_quarantined_rows_keep_raw_values(spark):
    rejected_row = audits.get_rejected_rows(
        make_raw_df(spark, {"price": math.nan, "product_category": " Tea "})
    ).first()
    assert math.isnan(rejected_row.price)
    assert rejected_row.product_category == " Tea "


def test_cleaning_is_idempotent(spark, awkward_dir):
    clean_df = inputs.load_clean_orders(spark, awkward_dir)
    assert_same_table(cleaning.clean_orders(clean_df).toArrow(), clean_df.toArrow())


def test_calendar_uses_iso_weeks_but_calendar_years(spark):
    orders_df = orders(
        spark, {"order_date": "2022-01-01"}, {"order_date": "2024-12-30"}
    )
    assert collect_in_row_order(orders_df, *schema.CALENDAR) == [
        (2022, 1, "January", "Q1", 52, "Saturday", True),
        (2024, 12, "December", "Q4", 1, "Monday", False),
    ]


def test_pricing_features_use_reported_revenue(spark):
    discounted_order = {
        "price": 49.99,
        "discount_percent": 15.0,
        "quantity_sold": 3,
        "total_revenue": 100.0,
    }
    orders_df = orders(
        spark,
        {**discounted_order, "discounted_price": 42.49},
        {**discounted_order, "discounted_price": 42.55},
        {"discounted_price": None},
        {"price": 0.05, "discounted_price": 0.0},
    )
    assert collect_in_row_order(orders_df, *schema.PRICING) == [
        (33.33, 7.5, True, 0.85, True),
        (33.33, 7.5, True, 0.85, False),
        (10.0, 0.0, False, 1.0, False),
        (10.0, 0.0, False, 1.0, False),
    ]


@pytest.mark.parametrize(
    ("column", "segment", "labels"),
    [
        (
            "discount_percent",
            "discount_segment",
            {0: "No discount", 0.5: "1-10%", 30: "21-30%", 100: "30%+"},
        ),
        (
            "rating",
            "rating_segment",
            {
                0: "Poor (0-2)",
                3: "Average (2-3)",
                4: "Good (3-4)",
                5: "Excellent (4-5)",
            },
        ),
        ("rating", "is_high_rating", {3.99: False, 4: True}),
        (
            "quantity_sold",
            "volume_segment",
            {1: "1 unit", 5: "4-5 units", 100: "6+ units", 101: None},
        ),
    ],
)
def test_fixed_segment_boundaries(spark, column, segment, labels):
    orders_df = orders(spark, *({column: value} for value in labels))
    assert collect_in_row_order(orders_df, segment) == list(labels.values())


def test_tied_values_share_a_quantile_segment(spark):
    prices = [5.0, 5.0, 5.0, 20.0, 30.0, 30.0]
    enriched_df = features.enrich(
        cleaning.clean_orders(
            make_raw_df(spark, *({"price": p, "total_revenue": p} for p in prices))
        )
    )
    assert set(enriched_df.dtypes) == set(schema.PROCESSED.items())
    assert collect_in_row_order(enriched_df, "price_segment") == ["Very Low"] * 3 + [
        "Medium",
        "High",
        "High",
    ]
    assert (
        collect_in_row_order(enriched_df, "is_top_revenue") == [False] * 4 + [True] * 2
    )


@pytest.mark.parametrize("n", [7, 8, 9, 10, 11])
def test_quantile_segments_match_interpolated_percentiles(spark, n):
    amounts = pd.Series([float(i**2) for i in range(1, n + 1)])
    orders_df = orders(
        spark, *({"price": amount, "total_revenue": amount} for amount in amounts)
    )
    segmented_df = features.with_quantile_segments(orders_df)
    quintiles = pd.qcut(amounts, 5, labels=features.PRICE_SEGMENTS)
    assert collect_in_row_order(segmented_df, "price_segment") == list(quintiles)
    assert collect_in_row_order(segmented_df, "is_top_revenue") == list(
        amounts >= amounts.quantile(0.8)
    )


def test_monthly_growth_skips_missing_months_and_is_null_after_zero(spark):
    sales = [
        ("2023-01-09", 40.0),
        ("2022-12-01", 20.0),
        ("2022-01-31", 10.0),
        ("2021-06-01", 0.001),
    ]
    trend_df = marts.MONTHLY_TREND.build(
        orders(spark, *(make_sale(*sale) for sale in sales))
    )
    assert values(trend_df, "year", "month", "revenue_cumsum", "mom_growth_pct") == [
        (2021, 6, 0.0, None),
        (2022, 1, 10.0, None),
        (2022, 12, 30.0, 100.0),
        (2023, 1, 70.0, 100.0),
    ]


def test_daily_sales_are_sorted_by_date(spark):
    daily_df = marts.DAILY_SALES.build(
        orders(spark, make_sale("2023-03-03", 0.2), make_sale("1970-01-01", 0.1))
    )
    assert values(daily_df, "order_date", "revenue_cumsum") == [
        (date(1970, 1, 1), 0.1),
        (date(2023, 3, 3), 0.3),
    ]


def test_null_keys_are_excluded_from_marts_but_counted_in_kpis(spark):
    region_revenues = [("b", 10.0), ("a", 10.0), ("", 20.0), (None, 60.0)]
    orders_df = orders(
        spark,
        *(
            {"customer_region": region, "total_revenue": revenue}
            for region, revenue in region_revenues
        ),
        {"order_id": None, "customer_region": None, "product_id": None},
    )
    shares = values(
        marts.REGION.build(orders_df), "customer_region", "revenue_share_pct"
    )
    assert shares == [("", 50.0), ("a", 25.0), ("b", 25.0)]
    kpis_df = marts.build_kpis(marts.compute_product_totals(orders_df))
    assert values(kpis_df, "total_revenue", "total_orders", "unique_products") == [
        (110.0, 5, 1)
    ]
    assert values(marts.CATEGORY.build(orders_df), "nb_orders") == [4]


def test_insights_break_ties_by_smallest_non_null_label(spark):
    tied_orders = [
        dict.fromkeys(schema.LABEL_COLUMNS, label)
        for label in ("m", "z", "B", "a", "é")
    ]
    orders_df = orders(
        spark,
        *tied_orders,
        *({**order, "customer_region": None} for order in tied_orders),
    )
    insights_df = exploration.insights(orders_df)
    assert values(insights_df, "top_category", "top_region", "top_payment") == [
        ("B", "B", "B")
    ]


def test_marts_are_identical_under_any_partitioning(spark, sample_dir):
    raw_df = datasets.raw_orders(spark, sample_dir)
    single_partition_rows, multi_partition_rows = (
        sorted(
            values(
                marts.BY_PRODUCT.build(
                    cleaning.clean_orders(raw_df).repartition(n, "price")
                )
            )
        )
        for n in (1, 13)
    )
    assert single_partition_rows == multi_partition_rows

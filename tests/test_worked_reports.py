"""Tests for reports on five orders against hand-computed expected values.

The data includes a null in each key column, a revenue tie, and a date gap of most of a year.
"""

import math
from datetime import date

import pytest

from ordermill import queries
from ordermill.functions.numeric import OVERFLOW_MESSAGE
from ordermill.plans import exploration, marts, products
from tests.builders import (
    HEADER,
    make_csv_line,
    orders,
    make_raw_rows,
    values,
    write_data_folder,
)

COLUMNS = (
    *("order_id", "order_date", "product_id", "product_category", "customer_region"),
    *("payment_method", "price", "discount_percent", "quantity_sold", "rating"),
    *("discounted_price", "total_revenue", "source_file"),
)
ROWS = [
    (
        1,
        "2022-01-10",
        1,
        "Tea",
        "Europe",
        "Card",
        10.0,
        0.0,
        1,
        2.0,
        10.0,
        10.0,
        "a.csv",
    ),
    (
        2,
        "2023-01-10",
        1,
        " Tea",
        "Europe",
        "Card",
        20.0,
        25.0,
        2,
        4.0,
        16.0,
        30.0,
        "a.csv",
    ),
    (
        3,
        "2023-01-20",
        2,
        "Tea",
        "Europe",
        "Cash",
        40.0,
        0.0,
        1,
        5.0,
        None,
        40.0,
        "a.csv",
    ),
    (
        None,
        "2023-10-05",
        2,
        "Mugs",
        "Asia",
        None,
        50.0,
        0.0,
        2,
        4.0,
        50.0,
        100.0,
        "a.csv",
    ),
    (5, "2023-10-06", None, "Mugs", None, "Card", 5.0, 0.0, 4, 4.0, 5.0, 20.0, "a.csv"),
    # A duplicate with a malformed date, and an invalid order.
    (1, "soon", 1, "Tea", "Europe", "Card", 10.0, 0.0, 1, 2.0, 10.0, 10.0, "b.csv"),
    (
        7,
        "2023-01-10",
        1,
        "Tea",
        "Europe",
        "Card",
        -1.0,
        0.0,
        1,
        math.nan,
        10.0,
        10.0,
        "b.csv",
    ),
]
LINES = [
    HEADER,
    make_csv_line(1),
    "",
    make_csv_line(2, price="ask"),
    '3,"cut',
    f"{make_csv_line(4)},more",
    HEADER,
]
VIEWS = [
    {"view_id": 1, "pick_years": [1999]},
    {"view_id": 2, "pick_categories": ["Tea", "Tea", None]},
    {"view_id": 3, "pick_categories": [" Tea"]},
]

EXPECTED = {
    "csv_reject_report": [
        ("f.csv", 4, "bad_number", "price", LINES[3]),
        ("f.csv", 5, "unclosed_quote", None, LINES[4]),
        ("f.csv", 6, "too_many_fields", None, LINES[5]),
        ("f.csv", 7, "bad_number", "order_id", HEADER),
    ],
    "csv_schema_profile": [
        ("f.csv", "order_id", 0, 2, 0, 0, "bigint", True),
        ("f.csv", "price", 0, 0, 1, 1, "string", False),
    ],
    "quality_report_raw": [
        ("rows", "*", 7, None),
        ("columns", "*", 15, None),
        *(
            ("nulls", name, 1, 14.29)
            for name in ("order_id", "product_id", "customer_region")
        ),
        *(
            ("nulls", name, 1, 14.29)
            for name in ("payment_method", "rating", "discounted_price")
        ),
        ("duplicates", "order_id", 1, None),
        ("negative", "price", 1, None),
        ("negative", "total_revenue", 0, None),
        ("out_of_range", "rating", 1, None),
        ("out_of_range", "discount_percent", 0, None),
    ],
    "column_inventory": [(2, "order_id", "bigint", 7, 6), (6, "price", "double", 7, 7)],
    "source_file_quality": [
        ("a.csv", 5, 0, 0, 5, 0, 0, date(2022, 1, 10), date(2023, 10, 6), 200),
        ("b.csv", 2, 1, 1, 0, 1, 0, None, None, None),
    ],
    "price_coherence_audit": [(1, "Tea", 2, 1, 0, 2), (2, "Tea", 1, 1, 1, 0)],
    "mart_payment": [("Card", 60, 3, 7, 20, 60), ("Cash", 40, 1, 1, 40, 40)],
    "mart_category_region": [
        ("Mugs", "Asia", 100, 0, 4),
        ("Tea", "Europe", 80, 3, 3.67),
    ],
    "mart_discount_analysis": [
        ("No discount", 170, 3, 3.75, 2, 8),
        ("21-30%", 30, 1, 4, 2, 2),
    ],
    "mart_rating_analysis": [
        ("Poor (0-2)", 10, 1, 5, 10, 0),
        ("Good (3-4)", 150, 2, 5, 25, 8.33),
        ("Excellent (4-5)", 40, 1, 5, 40, 0),
    ],
    "mart_price_segment": [
        ("Very Low", 20, 1, 4, 0, 4),
        ("Low", 10, 1, 2, 0, 1),
        ("Medium", 30, 1, 4, 25, 2),
        ("High", 40, 1, 5, 0, 1),
        ("Very High", 100, 0, 4, 0, 2),
    ],
    "mart_volume_segment": [
        ("1 unit", 50, 2, 2, 0),
        ("2 units", 130, 1, 4, 12.5),
        ("4-5 units", 20, 1, 4, 0),
    ],
    "mart_category_monthly": [
        ("Mugs", 2023, 10, "October", 120, 1),
        ("Tea", 2022, 1, "January", 10, 1),
        ("Tea", 2023, 1, "January", 70, 2),
    ],
    "weekly_sales_trend": [
        (2022, 2, date(2022, 1, 10), 10, 1, 1, None),
        (2023, 2, date(2023, 1, 9), 30, 1, 2, 200),
        (2023, 3, date(2023, 1, 16), 40, 1, 1, 33.33),
        (2023, 40, date(2023, 10, 2), 120, 1, 6, 200),
    ],
    "eda_discount_impact": [("No discount", 4, 42.5, 2), ("21-30%", 1, 30, 2)],
    "eda_category_region_matrix": [
        ("Mugs", "Asia", 1, 1, 100, 0.0001),
        ("Mugs", "Europe", 1, 2, 0, 0),
        ("Tea", "Asia", 2, 1, 0, 0),
        ("Tea", "Europe", 2, 2, 80, 0.00008),
    ],
    "eda_category_region_pivot": [
        ("Mugs", 0, 100, 0, 0, 0, 0, 0, 0),
        ("Tea", 0, 0, 80, 0, 0, 0, 0, 0),
    ],
    "rating_revenue_correlation": [("Mugs", 2, None), ("Tea", 3, 1)],
    "quarterly_seasonality": [
        (2022, "Q1", 10, 100, None, None),
        (2023, "Q1", 70, 7000 / 190, 10, 600),
        (2023, "Q4", 120, 12000 / 190, None, None),
    ],
    "dashboard_measure_cube": [
        (31, None, None, None, None, None, 200, 5, 10, 40, 3.8, 5, 20, 10, 80),
        (30, None, None, None, None, None, 100, 1, 2, 100, 4, 0, 0, 0, 100),
    ],
    "measure_revenue_share": [
        (1, 200, 200, 100),
        (2, 80, 200, 40),
        (3, None, 200, None),
    ],
    "orders_with_mart_context": [
        (5, 5, "Mugs", None, "Card", 2023, 10, 20)
        + (120, 6, 1, 27.5, 0, 4, 5, 60)
        + (None,) * 7
        + (60, 3, 7, 20, 60)
        + (120, 1, 6, 27.5, 0, 4, 200, 71.43)
        + (None,) * 3
    ],
    "revenue_decomposition": [
        (0, None, None, None, 200, 5, None),
        (1, "Mugs", None, None, 120, 2, 60),
        (2, "Mugs", "Asia", None, 100, 1, 500 / 6),
        (2, "Mugs", None, None, 20, 1, 100 / 6),
        (3, "Mugs", "Asia", 2, 100, 1, 100),
        (3, "Mugs", None, None, 20, 1, 100),
    ],
    "dashboard_drill_down": [
        (2, 0, None, None, None, 80, 3, None),
        (2, 1, "Tea", None, None, 80, 3, 100),
        (2, 2, "Tea", "Europe", None, 80, 3, 100),
        (2, 3, "Tea", "Europe", 1, 40, 2, 50),
        (2, 3, "Tea", "Europe", 2, 40, 1, 50),
    ],
    "dashboard_report": [
        (2, "month", "2022-01", 1, 10, 10, 2),
        (2, "month", "2023-01", 2, 70, 35, 4.5),
        (2, "price_segment", "Low", 1, 10, 10, 2),
        (2, "price_segment", "Medium", 1, 30, 30, 4),
        (2, "price_segment", "High", 1, 40, 40, 5),
    ],
    "product_revenue_concentration": [
        (2, "Mugs", 1, 100, 100, 1000 / 18, 1000 / 18),
        (1, "Tea", 2, 40, 140, 400 / 18, 1400 / 18),
        (2, "Tea", 3, 40, 180, 400 / 18, 100),
    ],
    "product_monthly_trend": [
        (1, 2022, 1, 10, 1, 10, None, 100),
        (1, 2023, 1, 30, 2, 40, 200, 300 / 7),
        (2, 2023, 1, 40, 1, 40, None, 400 / 7),
        (2, 2023, 10, 100, 2, 140, 150, 100),
    ],
    "top_products_per_category_region": [
        ("Mugs", "Asia", 2, 1, 100, 2, 100),
        ("Tea", "Europe", 1, 1, 40, 3, 50),
        ("Tea", "Europe", 2, 2, 40, 1, 50),
    ],
    "orders_vs_product_baseline": [
        (1, 1, "Tea", 10, 0, 2, 15, 12.5, 2 / 3, 25),
        (2, 1, "Tea", 20, 25, 2, 15, 12.5, 4 / 3, 75),
        (3, 2, "Tea", 40, 0, 1, 40, 0, 1, 100),
        (4, 2, "Mugs", 50, 0, 1, 50, 0, 1, 100),
        (5, None, "Mugs", 5, 0, None, None, None, None, None),
    ],
    "segment_drift_after_refresh": [
        ("Very Low", "Very Low", False, False, 1, 20),
        ("Low", "Very Low", False, False, 1, 10),
        ("Medium", "Low", False, False, 1, 30),
        ("High", "Medium", False, False, 1, 40),
        ("Very High", "High", True, True, 1, 100),
    ],
}

#: For large reports, only the rows matching these filters are checked.
REPORT_FILTERS = {
    "csv_schema_profile": "column_name IN ('order_id', 'price')",
    "column_inventory": "column_name IN ('order_id', 'price')",
    "dashboard_measure_cube": "rolled_up >= 30 AND payment_method IS NULL",
    "orders_with_mart_context": "order_id = 5",
    "revenue_decomposition": "product_category IS DISTINCT FROM 'Tea'",
    "dashboard_report": "chart IN ('month', 'price_segment')",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("worked"),
        raw_orders=make_raw_rows(
            *(dict(zip(COLUMNS, row, strict=True)) for row in ROWS)
        ),
        order_feed=make_raw_rows(
            {"price": 1.0}, {"order_id": 9, "price": 99.0, "total_revenue": 999.0}
        ),
        order_file_lines=[
            {"line_id": 10 * i, "file_name": "f.csv", "line_text": text}
            for i, text in enumerate(LINES)
        ],
        dashboard_views=VIEWS,
    )


def normalize_rows(rows):
    def round_if_numeric(value):
        return round(float(value), 9) if isinstance(value, int | float) else value

    return sorted((tuple(map(round_if_numeric, row)) for row in rows), key=str)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    report_df = queries.catalog()[name](spark, data_dir).filter(
        REPORT_FILTERS.get(name, "true")
    )
    assert normalize_rows(values(report_df)) == normalize_rows(EXPECTED[name])


def test_iso_weeks_span_year_boundary_and_bulk_orders_get_null_segment(spark):
    units_by_date = {"2021-12-27": 100, "2022-01-01": 101, "2024-12-30": 102}
    orders_df = orders(
        spark,
        *({"order_date": day, "quantity_sold": n} for day, n in units_by_date.items()),
    )
    weeks = values(marts.build_weekly_trend(orders_df), "iso_year", "week", "nb_orders")
    assert weeks == [(2021, 52, 2), (2025, 1, 1)]
    segments = values(
        marts.build_volume_segments(orders_df), "volume_segment", "total_units"
    )
    assert segments == [("6+ units", 100), (None, 203)]


@pytest.mark.parametrize("absurd", [1e30, math.inf])
def test_extreme_revenue_gives_correct_result_or_overflow_error(spark, absurd):
    revenues = [10.0, 20.0, absurd]
    orders_df = orders(
        spark, *({"total_revenue": r} for r in revenues), {"product_category": "B"}
    )
    [mean] = values(exploration.describe(orders_df, ["total_revenue"]), "mean")
    assert mean == pytest.approx(absurd / 4)
    for build_report in (
        marts.CATEGORY.build,
        exploration.category_region_matrix,
        lambda df: exploration.category_region_pivot(df, ["Europe"]),
        products.top_per_category_region,
    ):
        with pytest.raises(Exception, match=OVERFLOW_MESSAGE):
            build_report(orders_df).collect()


def test_extreme_quantity_fails_only_when_reported_sum_overflows(spark):
    orders_df = orders(spark, {"quantity_sold": 2**63 - 1}, {"payment_method": "Cash"})
    assert values(exploration.discount_impact(orders_df), "mean_quantity") == [2.0**62]
    assert values(marts.PAYMENT.build(orders_df), "total_units") == [2**63 - 1, 1]
    with pytest.raises(Exception, match=OVERFLOW_MESSAGE):
        marts.CATEGORY.build(orders_df).collect()

"""Tests for audits and the revenue bridge, using hand-computed expected results."""

from datetime import date, timedelta

import pytest

from ordermill.plans import audits, products
from tests.builders import make_df, orders, values


@pytest.mark.usefixtures("at_any_scale")
def test_label_variants_map_to_most_common_spelling(spark):
    canonical = "Café tea"
    variants = ["CAFÉ TEA", "Cafe\u0301 tea", "Café \xa0tea", "Café tea\u200b"]
    categories = [canonical, f" {canonical}", *variants, "Cafe tea", "Europe"]
    orders_df = orders(
        spark, *({"product_category": c, "payment_method": None} for c in categories)
    )
    expected = [
        ("product_category", variant, canonical, 1, 10.0)
        for variant in sorted(variants)
    ]
    assert sorted(values(audits.find_label_variants(orders_df))) == expected


def test_volume_audit_flags_single_day_anomalies_but_not_level_shifts(spark):
    start = date(2023, 1, 2)
    weekly_counts = (
        [40] * 5 + [0] + [40] * 4 + [90] + [40] * 4 + [100] * 5 + [30] + [100] * 4
    )
    days = [
        start + timedelta(weeks=week)
        for week, count in enumerate(weekly_counts)
        for _ in range(count)
    ]
    anomalies_df = audits.detect_daily_volume_anomalies(
        orders(spark, *({"order_date": str(day)} for day in days))
    )
    assert sorted(values(anomalies_df)) == [
        (start + timedelta(weeks=5), 0, 40, 40, "gap"),
        (start + timedelta(weeks=10), 90, 40, 40, "spike"),
        (start + timedelta(weeks=20), 30, 100, 100, "dip"),
    ]


def test_revenue_bridge_reconciles_consecutive_years(spark):
    def make_order(product_id, year, units, price, revenue):
        measures = {"quantity_sold": units, "price": price, "total_revenue": revenue}
        return {"product_id": product_id, "order_date": f"{year}-06-01", **measures}

    orders_df = orders(
        spark,
        make_order(1, 2022, units=2, price=10.0, revenue=20.0),
        make_order(1, 2023, units=3, price=12.0, revenue=27.0),
        make_order(2, 2022, units=1, price=5.0, revenue=5.0),
        make_order(None, 2023, units=1, price=8.0, revenue=8.0),
        make_order(1, 2030, units=1, price=1.0, revenue=1.0),
    )
    assert values(products.revenue_bridge(orders_df)) == [
        ("Tea", 2023, 25, 10, 6, -9, 8, -5, 35)
    ]


def test_revenue_bridge_includes_launched_and_discontinued_categories(spark):
    sales = [
        ("Tea", 2022, 10.0),
        ("Tea", 2023, 10.0),
        ("Old", 2022, 70.0),
        ("New", 2023, 900.0),
    ]
    rows = [
        {
            "product_category": category,
            "order_date": f"{year}-06-01",
            "total_revenue": revenue,
        }
        for category, year, revenue in sales
    ]
    orders_df = orders(spark, *rows)
    assert sorted(values(products.revenue_bridge(orders_df))) == [
        ("New", 2023, 0, 0, 0, 0, 900, 0, 900),
        ("Old", 2023, 70, 0, 0, 0, 0, -70, 0),
        ("Tea", 2023, 10, 0, 0, 0, 0, 0, 10),
    ]


@pytest.mark.parametrize(("months", "left"), [([7], 0), ([7, 8], 0), ([7], 2)])
def test_volume_audit_flags_every_outage_day_but_not_gaps_around_outlier_dates(
    spark, months, left
):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(365)]
    outlier_date_counts = {
        date(1970, 1, 1): 500,
        date(2022, 9, 1): 1,
        date(2032, 1, 1): 1,
    }
    counts = {
        day: left if day.month in months else 200 for day in days
    } | outlier_date_counts
    counts_df = make_df(
        spark, {"day": "string", "n": "int"}, [(str(d), n) for d, n in counts.items()]
    )
    orders_df = counts_df.selectExpr(
        "explode(array_repeat(date(day), n)) AS order_date"
    )
    anomalies_df = audits.detect_daily_volume_anomalies(orders_df)
    assert sorted(values(anomalies_df, "order_date", "kind")) == [
        (date(1970, 1, 1), "spike"),
        *((day, "dip" if left else "gap") for day in days if day.month in months),
    ]

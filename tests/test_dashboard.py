"""Tests for dashboard slicers and time-based measures, using hand-computed expected results."""

import numpy as np
import pytest

from ordermill import schema
from ordermill.plans import dashboard
from ordermill.queries import inputs
from ordermill.runtime.scratch import materialize
from tests.builders import make_df, collect_in_row_order, orders, make_raw_df, values


@pytest.fixture
def sales(spark):
    monthly_revenue = {
        "2022-01": 10.0,
        "2022-03": 5.0,
        "2022-04": 8.0,
        "2022-12": 20.0,
        "2023-01": 40.0,
    }
    return orders(
        spark,
        *(
            {"order_date": f"{m}-15", "total_revenue": r}
            for m, r in monthly_revenue.items()
        ),
    )


def evaluate_view_measure(spark, measure, orders_df, **selection):
    """Evaluate a measure for one slicer selection and return its last column by (year, month)."""
    result_df = measure(
        orders_df, make_df(spark, schema.DASHBOARD_VIEW, [{"view_id": 1, **selection}])
    )
    return {(row.year, row.month): row[-1] for row in result_df.collect()}


def test_year_over_year_uses_prior_year_despite_year_slicer(spark, sales):
    actual = evaluate_view_measure(
        spark,
        dashboard.revenue_year_over_year,
        sales,
        pick_years=[2023],
        pick_quarters=["Q1"],
    )
    assert actual == {(2023, 1): 300.0, (2023, 0): pytest.approx(100 * 25 / 15)}


def test_month_over_month_requires_prior_month_in_same_year_and_view(spark, sales):
    actual = evaluate_view_measure(spark, dashboard.revenue_month_over_month, sales)
    assert {month: pct for month, pct in actual.items() if pct is not None} == {
        (2022, 4): 60.0
    }
    second_quarter = evaluate_view_measure(
        spark, dashboard.revenue_month_over_month, sales, pick_quarters=["Q2"]
    )
    assert second_quarter == {(2022, 4): None}


def test_cumulative_revenue_bounds_year_and_month_separately(spark, sales):
    actual = evaluate_view_measure(
        spark, dashboard.cumulative_revenue, sales, pick_years=[2023]
    )
    assert actual == {(2023, 1): 50.0}
    actual = evaluate_view_measure(
        spark, dashboard.cumulative_revenue, sales, pick_quarters=["Q4"]
    )
    assert actual == {(2022, 12): 43.0}


def test_nulls_are_included_only_when_slicer_is_unset(spark):
    orders_df = orders(
        spark, {}, {"customer_region": None}, {"customer_region": "Asia"}
    )

    def get_matching_row_numbers(**selection):
        return collect_in_row_order(
            dashboard.slice_orders(orders_df, selection), "row_no"
        )

    assert get_matching_row_numbers(customer_region=[], year=None) == [1, 2, 3]
    assert get_matching_row_numbers(
        customer_region=["Asia", "Europe", None], year=[2023]
    ) == [1, 3]
    assert get_matching_row_numbers(customer_region=["Asia"], quarter=["Q1"]) == []
    with pytest.raises(ValueError, match="colour"):
        get_matching_row_numbers(colour=["red"])


def test_measures_group_by_any_column(spark):
    orders_df = orders(
        spark, {"discount_percent": 25.0, "quantity_sold": 3}, {"rating": 1.0}
    )
    assert values(dashboard.measures(orders_df, by=["is_weekend"])) == [
        (False, 20.0, 2, 4, 10.0, 2.5, 12.5, 50.0, 7.5, 50.0)
    ]


def test_scatter_sample_is_deterministic_and_representative(spark, larger_sample_dir):
    clean_df = inputs.load_clean_orders(spark, larger_sample_dir)
    sample_pdf = dashboard.sample_scatter_points(clean_df).toPandas()
    orders_pdf = clean_df.toPandas()
    assert sample_pdf.row_no.nunique() == 1000
    assert values(
        dashboard.sample_scatter_points(clean_df.repartition(5)), "row_no"
    ) == list(sample_pdf.row_no)
    for column in ("row_no", "discount_percent", "total_revenue"):
        points = orders_pdf[column].unique()
        sample_cdf, population_cdf = (
            np.searchsorted(np.sort(pdf[column]), points, "right") / len(pdf)
            for pdf in (sample_pdf, orders_pdf)
        )
        assert np.abs(sample_cdf - population_cdf).max() < 0.07


@pytest.mark.usefixtures("at_any_scale")
def test_per_view_sample_matches_sample_of_filtered_orders(spark, larger_sample_dir):
    orders_df = materialize(inputs.load_orders_with_periods(spark, larger_sample_dir))
    selections = [
        {},
        {"year": [2023], "customer_region": ["Asia", None]},
        {"year": [1999]},
    ]
    selections.append(
        {"quarter": ["Q1"], "product_category": ["Apparel"], "year": [2022]}
    )
    views = [
        {
            "view_id": view_id,
            **{
                dashboard.SLICERS[slicer]: selected
                for slicer, selected in selection.items()
            },
        }
        for view_id, selection in enumerate(selections)
    ]
    samples_df = dashboard.scatter_sample_per_view(
        orders_df, make_df(spark, schema.DASHBOARD_VIEW, views)
    )
    assert sorted(values(samples_df)) == sorted(
        (view_id, *point)
        for view_id, selection in enumerate(selections)
        for point in values(
            dashboard.sample_scatter_points(
                dashboard.slice_orders(orders_df, selection)
            )
        )
    )


def test_slice_excludes_order_whose_first_row_does_not_match(spark):
    asia = {"customer_region": " Asia"}
    raw_df = make_raw_df(
        spark,
        {"price": 1.0},
        {"order_id": 1, **asia},
        asia,
        {"customer_region": "Eurasia"},
    )
    filtered_df = dashboard.slice_raw_orders(
        raw_df, {"customer_region": ["Asia", "asia"], "year": [2023]}
    )
    assert values(filtered_df, "order_id", "customer_region", "price_segment") == [
        (3, "Asia", "Medium")
    ]


def test_revenue_decomposition_partitions_scale_with_view_count(
    spark, sales, monkeypatch
):
    monkeypatch.setattr(dashboard, "_PAIRS_PER_TASK", 4)
    view_count = 3 * spark.sparkContext.defaultParallelism
    views_df = make_df(
        spark,
        schema.DASHBOARD_VIEW,
        [{"view_id": view_id} for view_id in range(view_count)],
    )
    decomposition_df = dashboard.revenue_decomposition_per_view(sales, views_df)
    assert decomposition_df.rdd.getNumPartitions() >= view_count
    expected = [
        (view_id, depth, 83.0) for view_id in range(view_count) for depth in range(4)
    ]
    assert sorted(values(decomposition_df, "view_id", "depth", "revenue")) == expected

"""Tests comparing sketches with exact counts, and models with brute force or holdout data."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from ordermill.models.discount_effect import fit_per_category
from ordermill.models.high_rating import score_holdout_orders
from ordermill.models.price_index import like_for_like_index
from ordermill.models.price_outliers import MAX_PRICES_IN_ROW, clip_outliers
from ordermill.models.product_clusters import (
    FEATURES,
    NotConvergedError,
    cluster_products,
)
from ordermill.models.revenue_forecast import forecast_month
from ordermill.queries import estimates, inputs
from ordermill.runtime.scratch import materialize
from tests.builders import collect_in_row_order, orders, values
from tests.comparison import assert_same_table

CUTOFF = date(2023, 7, 1)


@pytest.fixture(scope="module")
def realistic(spark, larger_sample_dir):
    return materialize(inputs.load_orders_with_periods(spark, larger_sample_dir))


@pytest.fixture(params=["realistic", "awkward"])
def any_orders(request, spark, realistic, awkward_dir):
    if request.param == "realistic":
        return realistic
    request.getfixturevalue("as_at_scale")
    return inputs.load_orders_with_periods(spark, awkward_dir)


def test_approx_segment_edges_are_within_rank_error_bound(
    spark, larger_sample_dir, realistic
):
    orders_pdf = realistic.toPandas()
    groups = {None: orders_pdf, **dict(iter(orders_pdf.groupby("product_category")))}
    edges = values(estimates.approx_segment_edges(spark, larger_sample_dir))
    assert len(edges) == len(groups) * 2 * 7
    for category, column, percentile, n, edge in edges:
        series = groups[category][column]
        assert n == len(series)
        assert (series < edge).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (series <= edge).sum() >= (percentile / 100 - 0.001) * n - 1


def test_approx_distinct_products_are_within_tolerance_at_every_rollup_level(
    spark, larger_sample_dir, realistic
):
    orders_pdf = realistic.toPandas()
    rollup_columns = ["product_category", "year", "month"]
    exact_counts = {(): (len(orders_pdf), orders_pdf.product_id.nunique())}
    for depth in (1, 2, 3):
        groups = orders_pdf.groupby(rollup_columns[:depth]).product_id
        exact_counts |= {key: (len(group), group.nunique()) for key, group in groups}
    actual = estimates.approx_distinct_products(spark, larger_sample_dir).collect()
    assert len(actual) == len(exact_counts)
    for row in actual:
        order_count, product_count = exact_counts[row[1 : 1 + row.depth]]
        assert row.order_count == order_count
        assert abs(row.products - product_count) <= max(2, 0.05 * product_count)


def test_approx_frequent_products_has_no_false_negatives(
    spark, larger_sample_dir, realistic
):
    exact_counts = realistic.toPandas().product_id.value_counts()
    frequent_pdf = estimates.approx_frequent_products(
        spark, larger_sample_dir
    ).toPandas()
    frequent_pdf = frequent_pdf.set_index("product_id")
    assert set(frequent_pdf.n) == {exact_counts.sum()}
    share = exact_counts / exact_counts.sum()
    assert (
        set(share.index[share >= 0.001])
        <= set(frequent_pdf.index)
        <= set(share.index[share >= 0.0005])
    )
    assert (
        frequent_pdf.estimated_orders - exact_counts
    ).abs().max() <= 0.0005 * exact_counts.sum()


def clip_by_brute_force(orders_df):
    remaining_pdf = pd.DataFrame(
        values(orders_df.dropna(subset="product_id"), "row_no", "product_id", "price")
    )
    removed, iteration = [], 0
    while True:
        iteration += 1
        prices = remaining_pdf.groupby(1)[2]
        is_outlier = (
            remaining_pdf[2] - prices.transform("mean")
        ).abs() > 3 * prices.transform("std") + 0.005
        if not is_outlier.any():
            means = prices.mean()
            return sorted(
                (*row, removed_in, pytest.approx(means[row[1]], rel=1e-12))
                for row, removed_in in removed
            )
        removed += [
            (row, iteration)
            for row in remaining_pdf[is_outlier].itertuples(index=False)
        ]
        remaining_pdf = remaining_pdf[~is_outlier]


@pytest.mark.parametrize("in_row", [0, 5, MAX_PRICES_IN_ROW])
def test_outliers_match_brute_force(any_orders, in_row):
    expected = clip_by_brute_force(any_orders)
    assert expected
    assert (
        collect_in_row_order(clip_outliers(any_orders, max_prices_in_row=in_row))
        == expected
    )


@pytest.mark.parametrize("in_row", [7, MAX_PRICES_IN_ROW])
def test_clipping_iterates_until_convergence(spark, in_row):
    prices = [10.0] * 30 + [10.0**power for power in range(2, 14)]
    orders_df = orders(
        spark, *({"price": price} for price in prices), {"product_id": 2}
    )
    actual = collect_in_row_order(
        clip_outliers(orders_df, max_prices_in_row=in_row),
        "removed_in",
        "settled_price",
    )
    assert actual == [(iteration, 10.0) for iteration in range(12, 0, -1)]


@pytest.mark.parametrize("in_row", [0, MAX_PRICES_IN_ROW])
def test_clipping_tolerates_one_cent_deviation(spark, in_row):
    baseline_rows = [{"product_id": product_id} for product_id in (1, 2)] * 20
    orders_df = orders(
        spark,
        *baseline_rows,
        {"product_id": 1, "price": 10.01},
        {"product_id": 2, "price": 10.02},
    )
    assert values(clip_outliers(orders_df, max_prices_in_row=in_row), "price") == [
        10.02
    ]


def test_price_index_matches_least_squares(any_orders):
    log_prices_df = any_orders.dropna(subset="product_id").selectExpr(
        "product_id", "year * 100 + month AS month", "ln(price) AS y"
    )
    log_prices_pdf = log_prices_df.toPandas()
    base_month = log_prices_pdf.month.value_counts().sort_index().idxmax()
    design = (
        pd.get_dummies(log_prices_pdf.month, dtype=float)
        .drop(columns=base_month)
        .assign(y=log_prices_pdf.y)
    )
    design -= design.groupby(log_prices_pdf.product_id).transform("mean")
    y = design.pop("y")
    expected = {
        base_month: 100,
        **dict(zip(design.columns, 100 * np.exp(np.linalg.lstsq(design, y)[0]))),
    }
    actual = {
        row.year * 100 + row.month: row.price_index
        for row in like_for_like_index(any_orders).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-9)


def test_price_index_chains_linked_months_and_is_null_for_unlinked_months(spark):
    sales = [
        (1, 1, 10),
        (1, 1, 10),
        (1, 2, 11),
        (2, 2, 500),
        (2, 3, 1000),
        (3, 3, 4),
        (3, 4, 2),
    ]
    sales += [(4, 7, 1), (4, 8, 2), (5, 9, 3)]
    orders_df = orders(
        spark,
        *(
            {"product_id": p, "order_date": f"2023-0{m}-01", "price": x}
            for p, m, x in sales
        ),
    )
    actual = dict(values(like_for_like_index(orders_df), "month", "price_index"))
    assert actual == pytest.approx(
        {1: 100, 2: 110, 3: 220, 4: 110, 7: None, 8: None, 9: None}
    )
    assert values(like_for_like_index(orders_df.where("month = 9")), "price_index") == [
        100
    ]


def test_clusters_are_compact_and_do_not_depend_on_partitioning(realistic):
    clusters_pdf = cluster_products(realistic).orderBy("product_id").toPandas()
    scaled = clusters_pdf[list(FEATURES)] / clusters_pdf[list(FEATURES)].std()
    centroids = scaled.groupby(clusters_pdf.cluster_no).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    total_sum_of_squares = ((scaled - scaled.mean()) ** 2).sum().sum()
    assert (
        squared_distances[clusters_pdf.index, clusters_pdf.cluster_no].sum()
        <= 0.6 * total_sum_of_squares
    )
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster_no).mean() >= 0.9
    reclustered_df = cluster_products(realistic.repartition(3, "price")).orderBy(
        "product_id"
    )
    assert values(reclustered_df, "cluster_no") == list(clusters_pdf.cluster_no)


def test_fewer_products_than_clusters(spark):
    orders_df = orders(spark, {"price": 90.0}, {"product_id": 2}, {"product_id": None})
    assert sorted(values(cluster_products(orders_df), "product_id", "cluster_no")) == [
        (1, 1),
        (2, 0),
    ]
    assert values(
        cluster_products(orders_df.where("product_id = 2")), "cluster_no"
    ) == [0]


def test_models_return_null_for_infinite_price(spark):
    orders_df = orders(
        spark, {}, {"order_date": "2023-06-01", "price": np.inf}, {"product_id": 2}
    )
    assert values(like_for_like_index(orders_df), "price_index") == [None, None]
    clusters_df = cluster_products(orders_df).orderBy("product_id")
    assert values(clusters_df, "log_price", "cluster_no") == [
        (None, 0),
        (pytest.approx(np.log(10)), 1),
    ]


def test_regression_matches_least_squares(any_orders):
    fits_by_category = {row[0]: row[1:] for row in values(fit_per_category(any_orders))}
    orders_df = any_orders.select(
        "product_category", "discount_percent", "price", "rating", "quantity_sold"
    )
    for category, group in orders_df.toPandas().groupby("product_category"):
        design = np.column_stack(
            [
                np.ones(len(group)),
                group.discount_percent,
                np.log(group.price),
                group.rating,
            ]
        )
        coefficients = np.linalg.lstsq(design, group.quantity_sold)[0]
        rmse = np.sqrt(np.mean((design @ coefficients - group.quantity_sold) ** 2))
        order_count, *actual = fits_by_category.pop(category)
        assert order_count == len(group)
        assert actual == (
            pytest.approx([*coefficients, rmse], rel=1e-8)
            if len(group) >= 30
            else [None] * 5
        )
    assert not fits_by_category


def test_regression_requires_thirty_orders_and_recovers_exact_coefficients(spark):
    linear_rows = [
        {
            "discount_percent": i,
            "quantity_sold": 1 + 2 * i,
            "price": 1 + i % 7,
            "rating": i % 5,
        }
        for i in range(30)
    ]
    orders_df = orders(
        spark,
        *linear_rows,
        *({**order, "product_category": "Few"} for order in linear_rows[1:]),
    )
    unfitted_row, fitted_row = values(
        fit_per_category(orders_df).orderBy("order_count")
    )
    assert unfitted_row[1:] == (29, None, None, None, None, None)
    assert fitted_row[1:] == pytest.approx((30, 1, 2, 0, 0, 0), abs=1e-6)


def test_regression_is_null_for_constant_or_collinear_features(spark):
    rng = random.Random(0)
    ratings = [rng.randrange(50) / 10 for _ in range(40)]
    random_rows = [
        {"rating": r, "price": rng.uniform(1, 9), "quantity_sold": rng.randint(1, 5)}
        for r in ratings
    ]
    orders_df = orders(
        spark,
        *(
            {**order, "product_category": "constant", "discount_percent": 0.1}
            for order in random_rows
        ),
        *(
            {
                **order,
                "product_category": "collinear",
                "discount_percent": 3 + 7 * order["rating"],
            }
            for order in random_rows
        ),
    )
    actual = values(
        fit_per_category(orders_df), "order_count", "discount_effect", "rmse"
    )
    assert actual == [(40, None, None)] * 2


def test_classifier_outperforms_base_rate_on_holdout_orders(realistic):
    scored_pdf = score_holdout_orders(realistic, CUTOFF).toPandas()
    orders_pdf = realistic.toPandas()
    base_rate = (orders_pdf.rating[orders_pdf.order_date < CUTOFF] >= 4).mean()
    assert set(scored_pdf.row_no) == set(
        orders_pdf.row_no[orders_pdf.order_date >= CUTOFF]
    )
    model_error, baseline_error = (
        ((prediction - scored_pdf.is_high_rating) ** 2).mean()
        for prediction in (scored_pdf.probability, base_rate)
    )
    assert model_error <= 0.9 * baseline_error


def test_classifier_does_not_leak_holdout_labels(any_orders):
    flipped_df = any_orders.withColumn(
        "rating", expr(f"if(order_date < '{CUTOFF}', rating, 5 - rating)")
    )
    original_scores, flipped_scores = (
        collect_in_row_order(score_holdout_orders(df, CUTOFF), "probability")
        for df in (any_orders, flipped_df)
    )
    assert original_scores == pytest.approx(flipped_scores, rel=1e-12)
    assert all(0 <= probability <= 1 for probability in original_scores)


def test_classifier_predicts_one_half_without_training_data(spark):
    assert values(
        score_holdout_orders(orders(spark, {}), date(2000, 1, 1)), "probability"
    ) == [0.5]


@pytest.mark.parametrize("month", [2, 11, 12])
def test_forecast_outperforms_flat_baseline_in_seasonal_months(realistic, month):
    forecast_pdf = forecast_month(realistic, 2023, month).toPandas()
    model_error, baseline_error = (
        ((prediction - forecast_pdf.actual) ** 2).sum()
        for prediction in (forecast_pdf.forecast, forecast_pdf.baseline)
    )
    assert model_error <= 0.8 * baseline_error


@pytest.mark.parametrize("month", [1, 3, 8])
def test_forecast_monthly_total_is_within_tolerance(realistic, month):
    forecast_pdf = forecast_month(realistic, 2023, month).toPandas()
    assert forecast_pdf.forecast.sum() == pytest.approx(
        forecast_pdf.actual.sum(), rel=0.25
    )


def test_forecast_does_not_leak_target_month(any_orders):
    history_only_forecast_df = forecast_month(
        any_orders.where("order_date < '2023-12-01'"), 2023, 12
    )
    forecast_df = forecast_month(any_orders, 2023, 12)
    assert_same_table(
        forecast_df.drop("actual").toArrow(),
        history_only_forecast_df.drop("actual").toArrow(),
    )
    assert all(0 <= forecast < np.inf for forecast in values(forecast_df, "forecast"))


@pytest.mark.parametrize(
    ("day", "baseline"),
    [("1970-01-01", 0), ("2022-11-30", 0), ("2022-12-01", 2), ("2023-11-30", 2)],
)
def test_forecast_from_a_single_order(spark, day, baseline):
    orders_df = orders(
        spark,
        {"order_date": day, "total_revenue": 730.0},
        {"order_date": "2023-12-31"},
        {"order_date": "2023-12-31", "product_category": "New"},
    )
    forecast_df = forecast_month(orders_df, 2023, 12).orderBy("order_date")
    assert values(forecast_df, "actual", "baseline") == [(0, baseline)] * 30 + [
        (10, baseline)
    ]
    assert all(0 <= forecast <= 730 for forecast in values(forecast_df, "forecast"))


def test_forecast_uses_third_year_of_history(spark):
    def forecast_december_10(revenue_in_2021):
        days = pd.date_range("2021-01-01", "2023-11-30").strftime("%Y-%m-%d")
        revenues = dict.fromkeys(days, 10.0) | {
            "2021-12-10": revenue_in_2021,
            "0001-12-10": 1.0,
        }
        daily_rows = [
            {"order_date": day, "total_revenue": r} for day, r in revenues.items()
        ]
        orders_df = orders(spark, *daily_rows * 9)
        return values(
            forecast_month(orders_df, 2023, 12).where("day(order_date) = 10"),
            "forecast",
        )[0]

    assert forecast_december_10(10.0) == pytest.approx(90)
    assert forecast_december_10(100.0) > 200


def test_clustering_raises_if_not_converged(realistic):
    with pytest.raises(NotConvergedError):
        cluster_products(realistic, max_steps=1)

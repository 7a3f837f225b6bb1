"""Regression tests for the physical plan properties that let queries scale."""

import re

import pytest

from ordermill import queries
from ordermill.operators.joins import KeySet, attach
from ordermill.plans import audits
from ordermill.sources import datasets
from tests.builders import collect_in_row_order, physical_plan, make_raw_df, settings


def get_query_plan(spark, data_dir, query_name):
    return physical_plan(queries.catalog()[query_name](spark, data_dir))


def get_shuffle_child(plan, exchange_key):
    """Return the child operator of the exchange that hash-partitions on the given key."""
    return re.search(
        rf"Exchange hashpartitioning\({exchange_key}, \d+\).*\n(.*)", plan
    )[1]


@pytest.mark.parametrize(
    "name",
    [
        "clean_orders",
        "mart_kpis",
        "mart_category",
        "mart_monthly_trend",
        "mart_top_products",
        "eda_insights",
        "dashboard_measures",
        "dashboard_measure_cube",
        "measure_revenue_yoy",
        "measure_cumulative_revenue",
        "top_products_per_category_region",
        "discount_quantity_regression",
    ],
)
def test_query_scans_once_stays_in_jvm_and_deduplicates_before_shuffle(
    spark, sample_dir, name
):
    plan = get_query_plan(spark, sample_dir, name)
    assert plan.count("FileScan parquet [row_no") == 1
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan)
    assert re.search(
        r"WindowGroupLimit .*, 1, Partial", get_shuffle_child(plan, r"order_id#\w+")
    )


def test_validation_only_columns_are_read_but_not_shuffled(spark, sample_dir):
    plan = get_query_plan(spark, sample_dir, "mart_payment")
    assert not re.search("customer_region|review_count|source_file", plan)
    shuffled_columns = re.search(r"Partial\n.*Sort.*\n.*Project \[(.*?), \(", plan)[1]
    assert re.sub(r"#\w+", "", shuffled_columns).split(", ") == [
        "row_no",
        "order_id",
        "quantity_sold",
        "payment_method",
        "total_revenue",
    ]


def test_product_rankings_avoid_full_sort(spark, sample_dir):
    assert "TakeOrderedAndProject(limit=100" in get_query_plan(
        spark, sample_dir, "mart_top_products"
    )
    plan = get_query_plan(spark, sample_dir, "top_products_per_category_region")
    assert "101, Partial" in get_shuffle_child(
        plan, r"product_category#\w+, customer_region#\w+"
    )


@pytest.mark.parametrize("name", ["csv_reject_report", "csv_schema_profile"])
def test_csv_lines_are_split_only_once(spark, sample_dir, name):
    assert get_query_plan(spark, sample_dir, name).count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "name", ["quantile_segments", "product_monthly_trend", "orders_vs_product_baseline"]
)
def test_large_results_avoid_single_partition_exchange(spark, sample_dir, name):
    assert "SinglePartition" not in get_query_plan(spark, sample_dir, name)


def test_small_batch_key_lookup_does_not_shuffle_table(spark, sample_dir):
    batch_keys = KeySet(spark.range(10, 20).toDF("row_no"), ["row_no"])
    plan = physical_plan(batch_keys.absent_from(datasets.raw_orders(spark, sample_dir)))
    assert "hashpartitioning" not in plan
    assert "GreaterThanOrEqual(row_no,10), LessThanOrEqual(row_no,19)" in plan
    assert "ReadSchema: struct<row_no:bigint>" in plan


def test_slicer_filters_are_pushed_down_without_deduplicating_full_rows(
    spark, sample_dir
):
    plan = get_query_plan(spark, sample_dir, "slice_orders")
    assert "Window" not in plan
    assert re.search(r"PushedFilters: .*StringContains", plan)


def test_quarantine_does_not_shuffle_orders_without_duplicates(spark, monkeypatch):
    join_input_counts = []

    def attach_spy(facts_df, *args, **kwargs):
        join_input_counts.append(facts_df.count())
        return attach(facts_df, *args, **kwargs)

    monkeypatch.setattr(audits, "attach", attach_spy)
    raw_df = make_raw_df(
        spark, *[{}] * 9999, {"price": 0.0}, *({"order_id": i} for i in range(1, 501))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        actual = collect_in_row_order(
            audits.get_rejected_rows(raw_df), "reason", "first_row_no"
        )
    assert actual == [
        ("not_positive", None),
        *(("duplicate", i) for i in range(1, 501)),
    ]
    assert 1000 <= sum(join_input_counts) < 1500

"""Tests for streaming jobs under redelivery, late data, restarts and mid-batch failures."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from ordermill import cli, schema
from ordermill.incremental.orders import OUT_OF_ORDER_MESSAGE, FeedRules
from ordermill.sources.drop_folders import stream_feed
from ordermill.streaming.landing import FeedIngestor, FileExtractor
from ordermill.streaming.orders import OrderCleaner, OrderLabeller, publish_baseline
from ordermill.streaming.quality import QualityMonitor
from ordermill.streaming.sales import DailySales, TopProducts
from tests.builders import (
    make_arrow_table,
    make_csv_line,
    collect_in_row_order,
    orders,
    make_raw_df,
    make_raw_rows,
    values,
    write_csv,
)
from tests.failures import run_with_failure_after_each_commit


@pytest.fixture
def run_on(spark, tmp_path):
    """Run a job with one micro-batch per list of rows, injecting a failure after every commit."""

    def run_job(job_class, *batches, **options):
        (tmp_path / "inbox").mkdir()
        for batch_no, rows in enumerate(batches):
            file = tmp_path / "inbox" / f"{batch_no}.parquet"
            pq.write_table(make_arrow_table(schema.RAW, rows), file)
            os.utime(file, (batch_no, batch_no))

        def create_job():
            return job_class(spark, f"{tmp_path}/job", **options)

        stream_df = stream_feed(spark, f"{tmp_path}/inbox", max_bytes=1)
        assert (
            run_with_failure_after_each_commit(lambda: create_job().catch_up(stream_df))
            > 0
        )
        return create_job()

    return run_job


def test_each_csv_file_is_ingested_once_regardless_of_name_or_mtime(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = f"{tmp_path}/streams/extract"
    write_csv(input_dir / "orders[1].csv", make_csv_line(1), make_csv_line(1), "junk")
    write_csv(input_dir / "z.csv", make_csv_line(2))
    write_csv(input_dir / ".b.csv", make_csv_line(4))
    run_with_failure_after_each_commit(
        lambda: FileExtractor(spark, job_dir).watch(str(input_dir))
    )
    write_csv(input_dir / "_late.csv", make_csv_line(5))
    write_csv(input_dir / "held up.csv", make_csv_line(3))
    os.utime(input_dir / "held up.csv", (0, 0))
    for _ in range(2):
        assert (
            cli.main(
                ["stream", str(tmp_path), "extract", "--input", str(input_dir)], spark
            )
            == 0
        )

    job = FileExtractor(spark, job_dir)
    assert collect_in_row_order(job.raw_orders.read(), "order_id") == [1, 1, 2, 4, 3, 5]
    assert values(job.rejected_lines.read(), "file_name", "line_no") == [
        ("orders[1].csv", 4)
    ]
    assert ("orders[1].csv", 2, 1, 1, 20.0) in values(job.result())


def test_redelivered_rows_are_ingested_once_and_unchanged(run_on):
    rows = make_raw_rows(
        {}, {"order_id": 1, "price": -1.0, "product_category": " x "}, {}
    )
    job = run_on(FeedIngestor, rows[1:] + rows[2:], [], rows)
    assert [
        row.asDict() for row in job.raw_orders.read().orderBy("row_no").collect()
    ] == rows


def test_no_batch_is_skipped_after_checkpoint_loss(spark, tmp_path):
    job = FeedIngestor(spark, f"{tmp_path}/job")
    for batch_no in (1, 2):
        make_raw_df(spark, {}, first_row_no=batch_no).write.parquet(
            f"{tmp_path}/inbox/{batch_no}"
        )
        job.progress = f"{tmp_path}/progress-{batch_no}"
        job.catch_up(stream_feed(spark, f"{tmp_path}/inbox"))
    assert collect_in_row_order(job.raw_orders.read(), "row_no") == [1, 2]


def test_out_of_order_files_are_accepted_within_one_micro_batch(spark, tmp_path):
    first_row, second_row = make_raw_rows({"order_id": 1}, {"order_id": 1})
    (tmp_path / "inbox").mkdir()
    for mtime, row in enumerate([second_row, first_row]):
        pq.write_table(
            make_arrow_table(schema.RAW, [row]), tmp_path / "inbox" / f"{mtime}.parquet"
        )
        os.utime(tmp_path / "inbox" / f"{mtime}.parquet", (mtime, mtime))
    job = OrderCleaner(spark, f"{tmp_path}/job")
    job.catch_up(stream_feed(spark, f"{tmp_path}/inbox"))
    assert values(job.result(), "row_no") == [1]

    per_file_stream_df = stream_feed(spark, f"{tmp_path}/inbox", max_bytes=1)
    with pytest.raises(Exception, match=f"row 1 {OUT_OF_ORDER_MESSAGE}"):
        OrderCleaner(spark, f"{tmp_path}/cut").catch_up(per_file_stream_df)
    lenient_job = OrderCleaner(spark, f"{tmp_path}/cut", FeedRules(arrival_order=True))
    lenient_job.catch_up(per_file_stream_df)
    assert values(lenient_job.quarantine.read(), "row_no", "reason") == [
        (1, "duplicate")
    ]


def test_each_row_is_accepted_or_quarantined(run_on):
    initial_rows = make_raw_rows(
        {}, {"order_date": "pending"}, {"order_id": 1}, {"order_id": None}
    )
    late_rows = make_raw_rows({"order_id": 2}, {"order_id": None}, {}, first_row_no=5)
    job = run_on(OrderCleaner, initial_rows + initial_rows, late_rows + initial_rows)
    assert collect_in_row_order(job.result(), "row_no") == [1, 4, 7]
    assert collect_in_row_order(job.quarantine.read(), "row_no", "reason") == [
        (2, "bad_date"),
        (3, "duplicate"),
        (5, "duplicate"),
        (6, "duplicate"),
    ]


def test_late_order_updates_cumulative_revenue_of_later_days(run_on):
    initial_rows = make_raw_rows(
        {"order_date": "2024-03-01"}, {"order_date": "2024-03-02"}
    )
    late_rows = make_raw_rows(
        {"order_date": "2022-01-01"}, {"order_date": "2024-03-01"}, first_row_no=3
    )
    job = run_on(DailySales, initial_rows, late_rows + initial_rows)
    assert values(job.result(), "order_date", "nb_orders", "revenue_cumsum") == [
        (date(2022, 1, 1), 1, 10.0),
        (date(2024, 3, 1), 2, 30.0),
        (date(2024, 3, 2), 1, 40.0),
    ]


def test_newly_ranked_product_includes_revenue_from_earlier_batches(run_on):
    def make_sales(revenue_by_product, first_row_no):
        overrides = (
            {"product_id": product_id, "total_revenue": r}
            for product_id, r in revenue_by_product.items()
        )
        return make_raw_rows(*overrides, first_row_no=first_row_no)

    job = run_on(
        TopProducts,
        make_sales({1: 9.0, 2: 8.0, 3: 7.0}, 1),
        make_sales({3: 3.0, 2: 1.0}, 4),
        count=2,
    )
    ranking = values(job.result(), "rank", "product_id", "total_revenue", "nb_orders")
    assert ranking == [(1, 3, 10.0, 2), (2, 1, 9.0, 1)]


def test_late_file_can_still_trigger_alert(run_on):
    base_row = {"extracted_at": datetime(2024, 1, 2, 6)}
    initial_rows = make_raw_rows(
        *[base_row] * 4,
        {**base_row, "rating": None},
        {"extracted_at": datetime(2024, 6, 1)},
    )
    late_rows = make_raw_rows(
        {"extracted_at": datetime(2024, 1, 2, 5, 59), "price": -1.0, "rating": 7.0},
        first_row_no=7,
    )
    windows_df = (
        run_on(QualityMonitor, initial_rows, late_rows + initial_rows)
        .result()
        .orderBy("window_start")
    )
    assert values(windows_df, "window_start", "row_count", "bad_rows", "alert")[:5] == [
        (datetime(2024, 1, 1, 6), 1, 1, True),
        (datetime(2024, 1, 1, 12), 6, 2, True),
        (datetime(2024, 1, 1, 18), 6, 2, True),
        (datetime(2024, 1, 2, 0), 6, 2, True),
        (datetime(2024, 1, 2, 6), 5, 1, False),
    ]


@pytest.mark.parametrize(
    ("prices", "labels"),
    [
        (
            [1.0, 2.0, 3.0, 4.0, 5.0, 6.0],
            [("Low", True, 3.5), ("Very High", False, None)],
        ),
        ([], [(None, None, None)] * 2),
    ],
)
def test_orders_are_labelled_against_the_published_baseline(
    spark, warehouse, run_on, prices, labels
):
    publish_baseline(orders(spark, *({"price": price} for price in prices)), warehouse)
    rows = make_raw_rows(
        {"price": 3.0}, {"price": 99.0, "product_id": 2, "total_revenue": 9.0}
    )
    job = run_on(OrderLabeller, rows[:1], rows, baseline=warehouse)
    actual = collect_in_row_order(
        job.result(), "price_segment", "is_top_revenue", "usual_price"
    )
    assert actual == labels


def test_running_labeller_reloads_updated_baseline(spark, warehouse, tmp_path):
    publish_baseline(orders(spark, {"price": 1.0}), warehouse)
    job = OrderLabeller(spark, f"{tmp_path}/job", warehouse)
    job.process("before", make_raw_df(spark, {}))
    publish_baseline(orders(spark, {"price": 50.0}), warehouse)
    job.process("after", make_raw_df(spark, {}, first_row_no=2))
    labels = collect_in_row_order(job.result(), "price_segment", "usual_price")
    assert labels == [("Very High", 1.0), ("Very Low", 50.0)]

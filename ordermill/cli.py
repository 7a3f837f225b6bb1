"""Command-line interface with one subcommand per job."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill import queries
from ordermill.incremental.orders import FeedRules
from ordermill.jobs import deliveries, reports, tables
from ordermill.jobs.refresh import STEPS, StepFailedError, refresh
from ordermill.plans.quality import KNOWN_REGIONS, PLAUSIBLE_YEARS
from ordermill.runtime.scratch import materialize
from ordermill.runtime.session import tune_partitioning, get_session
from ordermill.sources import datasets
from ordermill.sources.order_files import FileLayout
from ordermill.sources.warehouse import MissingTableError, Warehouse
from ordermill.streaming.landing import FeedIngestor, FileExtractor
from ordermill.streaming.orders import OrderCleaner, OrderLabeller, publish_baseline
from ordermill.streaming.quality import QualityMonitor
from ordermill.streaming.sales import DailySales, TopProducts

log = logging.getLogger("ordermill")

STREAM_JOBS = {
    "extract": FileExtractor,
    "land": FeedIngestor,
    "clean": OrderCleaner,
    "label": OrderLabeller,
    "daily-sales": DailySales,
    "top-products": TopProducts,
    "monitor": QualityMonitor,
}

MAX_DISPLAY_ROWS = 100


class CheckFailedError(Exception):
    """Raised when a data quality check fails in strict mode."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(spark or get_session(), options)
    except (StepFailedError, MissingTableError, CheckFailedError) as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    warehouse = Warehouse(
        spark, options.warehouse, getattr(options, "compress_exports", False)
    )
    tune_partitioning(spark, warehouse.table_path(tables.RAW_ORDERS))
    return warehouse


def _run_refresh(warehouse: Warehouse, options: Namespace) -> None:
    refresh(
        options.input,
        warehouse,
        start_at=options.start_at,
        stop_after=options.stop_after,
        layout=FileLayout(
            options.by_header, options.keep_extra_columns, options.multi_line
        ),
        date_patterns=options.date_patterns,
        drop_bad_dates=options.drop_bad_dates,
    )


def _run_delivery_job(
    job: Callable[..., DataFrame], warehouse: Warehouse, options: Namespace
) -> None:
    batch_df = datasets.read_feed_batch(warehouse.spark, options.input)
    _show_results(
        {
            options.name: job(
                warehouse, options.name, batch_df, _build_feed_rules(options)
            )
        }
    )


def _run_withdraw(warehouse: Warehouse, options: Namespace) -> None:
    job_args = options.name, options.start, options.end, _build_feed_rules(options)
    _show_results({options.name: deliveries.withdraw_deliveries(warehouse, *job_args)})


def _build_feed_rules(options: Namespace) -> FeedRules:
    return FeedRules(options.date_patterns, getattr(options, "arrival_order", False))


def _run_quality(warehouse: Warehouse, _: Namespace) -> None:
    _show_results(
        reports.build_quality_reports(warehouse.read(tables.RAW_ORDERS), warehouse)
    )


def _run_expectations(warehouse: Warehouse, options: Namespace) -> None:
    raw_df = warehouse.read(tables.RAW_ORDERS)
    results_df = reports.check_expectations(
        raw_df, warehouse, tuple(options.years), options.regions
    )
    _report_checks(
        "expectations", results_df, "layer = 'processed' AND NOT passed", options.strict
    )


def _run_verify(warehouse: Warehouse, options: Namespace) -> None:
    _report_checks(
        "reconciliation", reports.reconcile(warehouse), "NOT balanced", options.strict
    )
    model_checks_df = reports.check_dashboard_model(warehouse)
    _report_checks(
        "dashboard model", model_checks_df, "repeated_keys > 0", options.strict
    )


def _run_quarantine(warehouse: Warehouse, options: Namespace) -> None:
    raw_df = warehouse.read(tables.RAW_ORDERS)
    rejected_df = reports.quarantine(raw_df, warehouse, options.date_patterns)
    _show_results(
        {"rejected rows": rejected_df.groupBy("reason", "column_name").count()}
    )


def _run_explore(warehouse: Warehouse, _: Namespace) -> None:
    _show_results(reports.build_exploration_report(warehouse))


def _run_dashboard(warehouse: Warehouse, options: Namespace) -> None:
    views = datasets.read_saved_views(warehouse.spark, options.views)
    _show_results(reports.prepare_dashboard(warehouse, views))


def _run_baseline(warehouse: Warehouse, _: Namespace) -> None:
    publish_baseline(warehouse.read(tables.PROCESSED_ORDERS), warehouse)


def _run_stream(warehouse: Warehouse, options: Namespace) -> None:
    job_class = STREAM_JOBS[options.job]
    available_kwargs = {"baseline": warehouse, "rules": _build_feed_rules(options)}
    init_params = inspect.signature(job_class).parameters
    job_kwargs = {
        name: value for name, value in available_kwargs.items() if name in init_params
    }
    job = job_class(
        warehouse.spark, f"{warehouse.root}/streams/{options.job}", **job_kwargs
    )
    job.watch(options.input, options.every)
    _show_results({options.job: job.result()})


def _run_query(spark: SparkSession, options: Namespace) -> None:
    result_df = queries.catalog()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show_results({options.name: result_df})


def _show_results(results: Mapping[str, DataFrame]) -> None:
    for title, df in results.items():
        print(title)
        df.show(MAX_DISPLAY_ROWS, truncate=40)


def _report_checks(
    title: str, report_df: DataFrame, failure_condition: str, strict: bool
) -> None:
    report_df = materialize(report_df)
    _show_results({title: report_df})
    if strict and (failure_count := report_df.filter(failure_condition).count()):
        raise CheckFailedError(f"{title}: {failure_count} checks failed")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ordermill", description="Sales analytics on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Warehouse, Namespace], None], help_text: str
    ):
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("warehouse", help="the folder of the tables and exports")
        subparser.set_defaults(
            run=lambda spark, options: handler(_warehouse(spark, options), options)
        )
        return subparser

    _add_refresh_commands(add_command)
    _add_report_commands(add_command)
    _add_delivery_commands(add_command)
    _add_query_commands(
        subparsers.add_parser("query", help="run a named query on a data folder")
    )
    return parser


def _add_refresh_commands(add_command: Callable[..., ArgumentParser]) -> None:
    full_refresh = add_command("refresh", _run_refresh, "extract, transform and load")
    full_refresh.add_argument(
        "--start-at", choices=STEPS, default=STEPS[0], help="resume at this step"
    )
    full_refresh.set_defaults(stop_after=STEPS[-1])
    extract = add_command(
        "extract", _run_refresh, "land CSV order files in the raw table"
    )
    transform = add_command("transform", _run_refresh, "clean and enrich the raw table")
    load = add_command(
        "load", _run_refresh, "build the staging table, intermediate tables and marts"
    )
    for step, subparser in zip(STEPS, (extract, transform, load), strict=True):
        subparser.set_defaults(start_at=step, stop_after=step)
        subparser.set_defaults(
            input=None, by_header=False, keep_extra_columns=False, multi_line=False
        )
        subparser.set_defaults(date_patterns=[], drop_bad_dates=False)

    for subparser in (full_refresh, transform, load):
        subparser.add_argument(
            "--compress-exports", action="store_true", help="write .csv.gz files"
        )
    for subparser in (full_refresh, extract):
        subparser.add_argument(
            "--input", help="the folder of CSV order files to extract"
        )
        for flag, help_text in (
            ("--by-header", "find the columns by each file's own header"),
            ("--keep-extra-columns", "do so, and keep all further columns as text"),
            ("--multi-line", "let quoted fields hold line breaks"),
        ):
            subparser.add_argument(flag, action="store_true", help=help_text)
    for subparser in (full_refresh, transform):
        _add_date_patterns(subparser)
        subparser.add_argument(
            "--drop-bad-dates",
            action="store_true",
            help="set sound orders with malformed dates aside instead of failing",
        )


def _add_report_commands(add_command: Callable[..., ArgumentParser]) -> None:
    add_command("quality", _run_quality, "report on the raw and the processed table")
    _add_date_patterns(
        add_command("quarantine", _run_quarantine, "store the rows that cleaning drops")
    )
    dashboard = add_command(
        "dashboard", _run_dashboard, "store the dashboard under every saved view"
    )
    dashboard.add_argument("--views", required=True, help="the saved views, as Parquet")
    add_command("explore", _run_explore, "store and show the exploratory report")
    expect = add_command("expect", _run_expectations, "check the order invariants")
    expect.add_argument(
        "--years", nargs=2, type=int, default=PLAUSIBLE_YEARS, metavar="YEAR"
    )
    expect.add_argument("--regions", nargs="+", default=KNOWN_REGIONS, metavar="REGION")
    expect.add_argument(
        "--strict", action="store_true", help="fail if processed orders break one"
    )
    verify = add_command(
        "verify",
        _run_verify,
        "reconcile the marts and validate the dashboard's exports",
    )
    verify.add_argument(
        "--strict", action="store_true", help="fail if anything does not add up"
    )


def _add_delivery_commands(add_command: Callable[..., ArgumentParser]) -> None:
    def add_delivery_command(
        name: str, job: Callable[..., DataFrame], help_text: str
    ) -> ArgumentParser:
        subparser = add_command(name, partial(_run_delivery_job, job), help_text)
        subparser.add_argument(
            "name", help="names the delivery; a name is applied only once"
        )
        subparser.add_argument(
            "--input", required=True, help="its raw rows, as Parquet"
        )
        return subparser

    merge = add_delivery_command(
        "merge", deliveries.merge_delivery, "add a delivery's new orders"
    )
    correct = add_delivery_command(
        "correct", deliveries.apply_corrections, "apply its corrections"
    )
    versions = add_delivery_command(
        "versions", deliveries.record_versions, "record its order versions"
    )
    withdraw = add_command(
        "withdraw", _run_withdraw, "take back the corrections extracted in a period"
    )
    withdraw.add_argument(
        "name", help="names the withdrawal; a name is applied only once"
    )
    withdraw.add_argument("start", type=datetime.fromisoformat, help="in UTC, included")
    withdraw.add_argument("end", type=datetime.fromisoformat, help="in UTC, excluded")

    add_command(
        "baseline",
        _run_baseline,
        "publish the edges and prices that the label stream uses",
    )
    stream = add_command("stream", _run_stream, "run a streaming job on a drop folder")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--input", required=True, help="the drop folder")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    for subparser in (merge, correct, versions, withdraw, stream):
        _add_date_patterns(subparser)
    for subparser in (merge, stream):
        subparser.add_argument(
            "--arrival-order",
            action="store_true",
            help="keep the row that came first, instead of failing when an earlier one comes late",
        )


def _add_date_patterns(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date-pattern",
        dest="date_patterns",
        action="append",
        default=[],
        metavar="PATTERN",
        help="also accept dates in this pattern, such as dd/MM/yyyy; can be repeated",
    )


def _add_query_commands(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, dest="name", metavar="name")
    for name, query_fn in queries.catalog().items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query_fn))
        subparser.set_defaults(run=_run_query)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )

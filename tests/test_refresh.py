"""Tests for the warehouse jobs, from CSV ingestion to exports, including failure cases."""

import csv
import gzip
import random
from itertools import product
from pathlib import Path

import pytest

from ordermill import cli, queries, schema
from ordermill.plans import marts, quality
from ordermill.sources.warehouse import Table
from tests.builders import (
    make_csv_line,
    make_df,
    make_raw_df,
    make_raw_rows,
    values,
    write_csv,
    write_data_folder,
)

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "1000",
    "spark.sql.files.openCostInBytes": "1",
}


def read_exported_records(export_dir):
    """Read an export as an external tool would: part files in order, each with its own header."""
    records = []
    for part_file in sorted(Path(export_dir).glob("part-*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inbox")
    write_csv(
        input_dir / "a.csv",
        make_csv_line(1, product_category='"Tea, loose"', total_revenue=30),
        make_csv_line(
            2, order_date="2019-12-31", customer_region="NA", product_id=2, price=20
        ),
        make_csv_line(3, rating=9),
        make_csv_line("TEST"),
    )
    write_csv(
        input_dir / "b.csv",
        make_csv_line(1),
        make_csv_line(3),
        make_csv_line(4, total_revenue=5, discount_percent=5),
    )
    return str(input_dir)


def test_export_preserves_row_order_across_files(spark, warehouse, as_at_scale):
    table = marts.CATEGORY_REGION.table
    rows = [(f"c{i % 7}", f"r{i:02d}", float(i % 5), 1, 1.0) for i in range(60)]
    warehouse.export(table, make_df(spark, table.columns, rows))
    assert len(list(Path(warehouse.export_path(table)).glob("part-*"))) > 1
    actual = [
        record["customer_region"]
        for record in read_exported_records(warehouse.export_path(table))
    ]
    assert actual == [
        row[1] for row in sorted(rows, key=lambda row: (-row[2], row[:2]))
    ]


def test_export_round_trips_special_characters_with_spark_and_csv_readers(
    spark, warehouse
):
    fragments = [
        "",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\0",
        "#",
        " ",
        "NA",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "é",
    ]
    texts = [None, *sorted(set(map("".join, product(fragments, repeat=3))))]
    table = Table("notes", {"text": "string", "no": "int"})
    warehouse.export(
        table, make_df(spark, table.columns, zip(texts, range(len(texts))))
    )
    csv_texts = [
        record["text"] for record in read_exported_records(warehouse.export_path(table))
    ]
    assert csv_texts == [text or "" for text in texts]
    spark_texts = values(warehouse.read_export(table).orderBy("no"), "text")
    assert spark_texts == [text or None for text in texts]


def test_distributions_list_the_most_frequent_label_first(spark):
    raw_df = make_raw_df(
        spark, *({"customer_region": region} for region in ["a", "z", "z", None, "m"])
    )
    distributions_df = quality.compute_distributions(
        raw_df, {"region": "customer_region"}
    )
    assert values(distributions_df, "subject", "pct") == [
        ("z", 40),
        ("a", 20),
        ("m", 20),
    ]


def test_query_command(spark, sample_dir, tmp_path):
    exit_code = cli.main(
        ["query", "mart_kpis", sample_dir, "--output", str(tmp_path / "out")], spark
    )
    assert exit_code == 0
    assert spark.read.parquet(str(tmp_path / "out")).columns == list(marts.KPIS.columns)


def read_compressed_lines(warehouse, table):
    part_files = sorted(Path(warehouse.export_path(table)).glob("part-*.csv.gz"))
    return [
        line
        for file in part_files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]


@pytest.fixture
def scratch_export(spark, tmp_path, warehouse, monkeypatch):
    """Return a function that runs a query on two orders and reads the IDs from its gzip export."""
    monkeypatch.setattr(
        "ordermill.queries.inputs.new_folder", lambda *_: warehouse.root
    )

    def get_exported_order_ids(query_name, table):
        data_dir = write_data_folder(tmp_path, raw_orders=make_raw_rows({}, {}))
        assert queries.catalog()[query_name](spark, data_dir).collect()
        records = csv.DictReader(
            map(bytes.decode, read_compressed_lines(warehouse, table))
        )
        return sorted(record["order_id"] for record in records)

    return get_exported_order_ids

"""Tests for scratch storage and batch-updated tables."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from ordermill.runtime import filesystem, scratch
from ordermill.sources.batch_table import BatchTable
from ordermill.sources.keyed_tables import InsertOnlyTable, UpsertTable
from tests.builders import make_df, values

COLUMNS = {"id": "bigint", "text": "string"}


def make_stub_session(master, checkpoint_dir=None):
    context = mock.Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_DIR_SETTING: checkpoint_dir}
    )


def test_uses_configured_checkpoint_dir():
    assert (
        scratch.get_checkpoint_dir(make_stub_session("yarn", "hdfs:///scratch/"))
        == "hdfs:///scratch"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_checkpoint_dir(make_stub_session(master))


def test_local_mode_falls_back_to_temp_checkpoint_dir():
    session = make_stub_session("local[2]")
    checkpoint_dir = scratch.get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_staged_files_are_deleted_on_error(spark):
    with pytest.raises(KeyError), scratch.staged(spark.range(3)) as staged_df:
        files = staged_df.inputFiles()
        assert all(filesystem.exists(spark, file) for file in files)
        raise KeyError
    assert files and not any(filesystem.exists(spark, file) for file in files)


def test_batch_writes_are_idempotent_and_durable(spark, tmp_path):
    def open_table():
        return BatchTable(spark, str(tmp_path), COLUMNS)

    assert values(open_table().read()) == []
    open_table().append("a", make_df(spark, COLUMNS, [(1, "first")]))
    open_table().append("a", make_df(spark, COLUMNS, [(1, "again")]))
    open_table().append("b", make_df(spark, COLUMNS, [(2, "second")]))
    assert sorted(values(open_table().read())) == [(1, "first"), (2, "second")]
    open_table().replace("c", open_table().read().filter("id = 2"))
    assert values(open_table().read()) == [(2, "second")]
    assert list(open_table().batches()) == ["c", "b", "a"]
    unused_versions = [
        Path(path).name.partition("-")[0] for path in open_table().unused_paths()
    ]
    assert unused_versions == ["0", "1"]


def test_concurrent_writer_fails_without_adding_rows(spark, tmp_path):
    first_writer, second_writer = (
        BatchTable(spark, str(tmp_path), COLUMNS) for _ in range(2)
    )
    first_writer.append("a", make_df(spark, COLUMNS, [(1, "one")]))
    with pytest.raises(FileExistsError):
        second_writer.append("b", make_df(spark, COLUMNS, [(2, "other")]))
    assert values(BatchTable(spark, str(tmp_path), COLUMNS).read()) == [(1, "one")]


def test_insert_only_table_skips_existing_keys(spark, tmp_path):
    table = InsertOnlyTable(spark, str(tmp_path), COLUMNS, ["id"])
    table.insert("a", make_df(spark, COLUMNS, [(1, "a"), (None, "a")]))
    assert values(table.insert("b", make_df(spark, COLUMNS, []))) == []
    for _ in range(2):
        actual = values(
            table.insert(
                "c", make_df(spark, COLUMNS, [(1, "c"), (None, "c"), (2, "c")])
            )
        )
        assert actual == [(2, "c")]
    assert table.read().count() == 3


def test_compaction_preserves_all_rows_and_batches(spark, tmp_path):
    table = InsertOnlyTable(spark, str(tmp_path), {"id": "bigint"}, ["id"], max_parts=3)
    for batch_no in range(6):
        assert values(table.insert(str(batch_no), spark.range(batch_no + 1))) == [
            batch_no
        ]
    assert len(table.parts) <= 3
    assert sorted(values(table.read())) == list(range(6))
    assert all(
        values(table.read(batch_id)) == [int(batch_id)] for batch_id in table.batches()
    )


@pytest.mark.usefixtures("at_any_scale")
def test_upsert_table_matches_dict_semantics_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COLUMNS, ["id"], max_parts=2)
    batches = [
        [(1, "a", 1), (2, "a", 1), (None, "a", 1)],
        [(1, "a", -1), (1, "b", 1), (3, "b", 1)],
        [(2, "a", -1), (3, "b", -1)],
        [(2, "d", 1), (None, "d", 1)],
    ]
    expected = {}
    for batch_no, changes in enumerate(batches):
        table.apply(str(batch_no), make_df(spark, {**COLUMNS, "sign": "int"}, changes))
        for key, text, sign in changes:
            if sign > 0:
                expected[key] = text
            else:
                del expected[key]
        assert sorted(values(table.current()), key=str) == sorted(
            expected.items(), key=str
        )
    assert list(table.batches()) == ["3", "2", "1", "0"]
    assert len(table.parts) == 2
    assert sorted(values(table.lookup(spark.range(2, 5)))) == [(2, "d")]
    assert table.read().filter("sign < 0").isEmpty()


@pytest.mark.usefixtures("as_at_scale")
def test_lookup_prunes_files_by_key_range(spark, tmp_path):
    table = InsertOnlyTable(spark, str(tmp_path), {"id": "bigint"}, ["id"])
    table.insert("history", spark.range(8000).selectExpr("nullif(id, 0) AS id"))
    assert len(table.read().inputFiles()) == 8

    def probe(*ids):
        matched_df = table.matching(make_df(spark, {"id": "bigint"}, zip(ids)))
        return len(matched_df.inputFiles()), set(values(matched_df))

    assert probe(1500, 9000, 9001) == (1, {1500})
    assert probe(None, 7999) == (2, {None, 7999})
    assert probe(-1, 9000) == (0, set())


@pytest.mark.usefixtures("at_any_scale")
def test_compaction_skips_large_history_and_preserves_tombstones(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COLUMNS, ["id"], max_parts=3)
    table.apply(
        "history", spark.range(5000).selectExpr("id", "md5(string(id)) text", "1 sign")
    )
    history_files = set(table.read().inputFiles())
    for batch_no in range(4):
        table.apply(
            str(batch_no),
            make_df(spark, {**COLUMNS, "sign": "int"}, [(batch_no * 1000, "old", -1)]),
        )
    assert len(table.parts) == 3
    assert history_files < set(table.read().inputFiles())
    assert table.current().count() == 4996


def test_commit_size_and_part_count_stay_bounded_over_many_batches(spark, tmp_path):
    peak_part_count = 0
    for batch_no in range(30):
        table = BatchTable(spark, str(tmp_path), {"id": "bigint"}, max_parts=4)
        table.append(
            f"batch {batch_no:02d}",
            spark.range(batch_no, batch_no + 1, numPartitions=1),
        )
        peak_part_count = max(peak_part_count, len(table.parts))
    commit_sizes = [
        file.stat().st_size for file in sorted((tmp_path / "commits").glob("*.json"))
    ]
    assert peak_part_count == 4
    assert max(commit_sizes) < 1.1 * max(commit_sizes[:4])
    assert table.has("batch 00") and not table.has("batch 30")
    assert sorted(values(table.read())) == list(range(30))


def test_current_around_separates_only_rows_known_to_be_unaffected_by_batch(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), COLUMNS, ["id"], max_parts=2)

    def upsert_and_split_ids(batch_id, start, end):
        table.apply(
            batch_id,
            spark.range(start, end).selectExpr("id", "string(id) text", "1 sign"),
        )
        return [sorted(values(df, "id")) for df in table.current_around("b")]

    table.apply("a", spark.range(3).selectExpr("id", "'a' text", "1 sign"))
    assert upsert_and_split_ids("b", 2, 99) == [[0, 1], list(range(2, 99))]
    assert upsert_and_split_ids("c", 99, 100) == [[], list(range(100))]

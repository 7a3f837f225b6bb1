"""Keyed tables that use file-level key ranges so a batch reads only the files it affects."""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit

from ordermill import schema
from ordermill.operators.dedup import keep_first
from ordermill.operators.joins import KeySet
from ordermill.runtime import filesystem
from ordermill.runtime.scratch import materialize, staged
from ordermill.sources.batch_table import MAX_PARTS, BatchTable

_KEY_RANGES_FILE = "_key_ranges.json"


class _FileKeyRange(NamedTuple):
    """Min/max statistics of a Parquet file's first key column. Both are None if it is all null."""

    path: str
    low: int | None
    high: int | None
    has_null: bool


class KeyedTable(BatchTable):
    """A table whose parts are range-partitioned and indexed by the (numeric) first key column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: schema.Columns,
        keys: Sequence[str],
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, path, columns, max_parts)
        self.keys = list(keys)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match ``keys_df`` on all the key columns it contains.

        ``keys_df`` is read twice, so it should be materialized. Files are pruned by key range.
        """
        key_set, candidate_files, _ = self._probe(keys_df, self.parts, trim=True)
        return key_set.found_in(self._scan(candidate_files))

    def _probe(
        self, keys_df: DataFrame, parts: list[str], trim: bool = False
    ) -> tuple[KeySet, list[str], list[str]]:
        """Return the lookup keys, the files in ``parts`` that may contain them, and the rest.

        ``trim`` drops keys outside the overall key range of ``parts``, since they cannot match.
        """
        files = [
            _FileKeyRange(f"{folder}/{name}", *stats)
            for folder in map(self._folder, parts)
            for name, *stats in json.loads(
                filesystem.read_text(self.spark, f"{folder}/{_KEY_RANGES_FILE}")
            )
        ]
        lower_bounds = {file.low for file in files} - {None}
        if trim and lower_bounds:
            max_key = max(file.high for file in files if file.high is not None)
            key_col = col(self.keys[0])
            keys_df = keys_df.filter(
                key_col.between(min(lower_bounds), max_key) | key_col.isNull()
            )
        key_set = KeySet(
            keys_df,
            [key for key in self.keys if key in keys_df.columns],
            sorted(lower_bounds),
        )

        candidates, pruned = [], []
        for file in files:
            in_range = file.low is not None and (
                bisect_left(key_set.lowest, file.low)
                < bisect_right(key_set.lowest, file.high)
            )
            (
                candidates
                if in_range or (file.has_null and key_set.has_null)
                else pruned
            ).append(file.path)
        return key_set, candidates, pruned

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self.keys)

    def _write(self, df: DataFrame, folder: str) -> None:
        df.sortWithinPartitions(*self.keys).write.parquet(folder)
        key_col = col(self.keys[0])
        by_file = self._scan([folder]).groupBy("_metadata.file_name")
        ranges = by_file.agg(
            F.min(key_col), F.max(key_col), bool_or(key_col.isNull())
        ).collect()
        filesystem.write_text(
            self.spark, f"{folder}/{_KEY_RANGES_FILE}", json.dumps(ranges)
        )


class InsertOnlyTable(KeyedTable):
    """A table that keeps the first row received for each key and never updates it.

    The table itself is the deduplication state, so keys never expire as they do with a watermark.
    """

    def insert(self, batch_id: str, df: DataFrame, costly: bool = False) -> DataFrame:
        """Insert rows with new keys and return them as stored. ``df`` must have one row per key.

        Replaying a committed batch is a no-op and returns the rows it originally inserted.
        The first batch is evaluated twice, once to find its key ranges, unless ``costly`` is set.
        """
        if not self.commits and not costly:
            self.append(batch_id, df)
        elif not self.has(batch_id):
            with staged(df.selectExpr(*self.columns)) as incoming_df:
                key_set, candidate_files, _ = self._probe(incoming_df, self.parts)
                self.append(batch_id, key_set.absent_from(self._scan(candidate_files)))
        return self.read(batch_id)


class UpsertTable(KeyedTable):
    """A merge-on-read table that returns the latest row written for each key.

    A batch stores only changes: inserted rows have ``sign`` 1 and retracted rows have -1.
    Corrections are spread across the whole history, so copy-on-write would rewrite most of the
    table for every batch. Instead, reads merge the deltas with the base (first) part, which is
    not compacted until the deltas outgrow it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: schema.Columns,
        keys: Sequence[str],
        max_parts: int = MAX_PARTS,
    ):
        stored_columns = {**columns, "sign": "int", "change_no": "int"}
        super().__init__(spark, path, stored_columns, keys, max_parts)

    def apply(
        self, batch_id: str, changes_df: DataFrame, arranged: bool = False
    ) -> None:
        """Append a batch of changes idempotently. Expects at most one row per key and ``sign``."""
        self.append(
            batch_id, changes_df.withColumn("change_no", lit(self.commits)), arranged
        )

    def changes(self, batch_id: str) -> DataFrame:
        """Return a batch's change records, including their ``sign``."""
        return self.read(batch_id).drop("change_no")

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df``, which should be materialized."""
        return self._present(self._latest(self.matching(keys_df)))

    def current(self) -> DataFrame:
        """Return the current row for each key. Key ranges with no changes skip the join."""
        unchanged_df, changed_df = self._layers()
        return unchanged_df.union(changed_df)

    def current_around(self, batch_id: str) -> tuple[DataFrame, DataFrame]:
        """Split the current rows into those known to be unaffected by a batch, and the rest."""
        if self._part_of(batch_id) in self.parts[1:]:
            return self._layers()
        return self._present(self._scan([])), self.current()

    def _layers(self) -> tuple[DataFrame, DataFrame]:
        """Return the current rows of the base part and of the delta parts separately."""
        base_parts = self.parts[:1]
        delta_parts = self.parts[1:]
        if not delta_parts:
            return self._present(self.read()), self._present(self._scan([]))
        changed_df = materialize(
            self._latest(self._scan(list(map(self._folder, delta_parts))))
        )
        key_set, candidate_files, pruned_files = self._probe(
            changed_df, base_parts, trim=True
        )
        unchanged_df = self._scan(pruned_files).union(
            key_set.removed_from(self._scan(candidate_files))
        )
        return self._present(unchanged_df), self._present(changed_df)

    def _condensed(self, df: DataFrame, is_whole_table: bool) -> DataFrame:
        latest_df = self._latest(df)
        return latest_df.filter("sign = 1") if is_whole_table else latest_df

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return keep_first(versions_df, self.keys, [desc("change_no"), desc("sign")])

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter("sign = 1").drop("sign", "change_no")

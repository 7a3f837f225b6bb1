"""A Parquet table with atomic, idempotent writes keyed by batch name.

Appending to or overwriting a Parquet directory is not atomic, so retrying an interrupted job could
lose or duplicate rows. Instead, each batch is written to its own directory (a part) and becomes
visible only when a small commit file references it. Concurrent writers are not supported.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill import schema
from ordermill.runtime import filesystem

#: Part count that triggers compaction of small parts, so that reads do not slow down over time.
MAX_PARTS = 24


class BatchTable:
    """A table with parts in ``<path>/data`` and a versioned commit log in ``<path>/commits``.

    Each commit records its batch name and the active parts, and ``<path>/batches`` indexes earlier
    batches by name. This keeps opening and writing to the table fast as batches accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: schema.Columns,
        max_parts: int = MAX_PARTS,
    ):
        self.spark, self.columns = spark, columns
        self._path, self._max_parts = path, max_parts
        self.commits = self._count_commits()
        self._last = {"batch": None, "part": None, "live": {}}
        if self.commits:
            self._last = self._read_commit(self.commits - 1)

    @property
    def parts(self) -> list[str]:
        """The active parts of the table, oldest first."""
        return list(self._last["live"])

    def batches(self) -> Iterator[str]:
        """Yield the names of committed batches, newest first."""
        for version in reversed(range(self.commits)):
            if (batch_name := self._read_commit(version)["batch"]) is not None:
                yield batch_name

    def has(self, batch_name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return batch_name == self._last["batch"] or filesystem.exists(
            self.spark, self._entry(batch_name)
        )

    def read(self, batch_name: str | None = None) -> DataFrame:
        """Read one batch, or the table snapshot from when this instance opened or last wrote it."""
        parts = self.parts if batch_name is None else [self._part_of(batch_name)]
        return self._scan(list(map(self._folder, parts)))

    def append(self, batch_name: str, df: DataFrame, arranged: bool = False) -> None:
        """Append rows, unless a batch with this name has already been committed.

        Set ``arranged`` if ``df`` is already partitioned to match the table's file layout.
        """
        if not self.has(batch_name):
            if len(self.parts) >= self._max_parts:
                self._merge_small_parts()
            self._commit(batch_name, df, replaced=[], arranged=arranged)

    def replace(self, batch_name: str, df: DataFrame) -> None:
        """Overwrite the table, unless a batch with this name has already been committed."""
        if not self.has(batch_name):
            self._commit(batch_name, df, replaced=self.parts)

    def unused_paths(self) -> list[str]:
        """Return the paths of replaced and uncommitted parts for a retention policy to delete.

        The retention period must allow in-flight reads and downstream table updates to finish.
        """
        all_parts = filesystem.list_names(self.spark, f"{self._path}/data")
        return [self._folder(part) for part in all_parts if part not in self.parts]

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame, part_dir: str) -> None:
        df.write.parquet(part_dir)

    def _condensed(self, df: DataFrame, is_full_compaction: bool) -> DataFrame:
        """Return the rows to write in place of the parts being compacted."""
        return df.hint("rebalance")

    def _merge_small_parts(self) -> None:
        """Compact the newest parts, starting at the oldest no larger than all later parts combined.

        A part therefore at least doubles in size when rewritten, which limits write amplification:
        a large history is not rewritten until an equal amount of new data has been added.
        """
        sizes = list(self._last["live"].values())
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        parts = self.parts[next(candidate_indices, len(sizes) - 2) :]
        df = self._scan(list(map(self._folder, parts)))
        self._commit(None, self._condensed(df, parts == self.parts), replaced=parts)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(schema.to_ddl(self.columns)).parquet(*paths)
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return self.spark.range(0).filter("false").selectExpr(*null_exprs)

    def _commit(
        self,
        batch_name: str | None,
        df: DataFrame,
        replaced: Sequence[str],
        arranged: bool = False,
    ) -> None:
        part = f"{self.commits}-{uuid.uuid4().hex}"
        df = df.selectExpr(*self.columns)
        self._write(df if arranged else self._arranged(df), self._folder(part))
        active_parts = {
            name: size
            for name, size in self._last["live"].items()
            if name not in replaced
        }
        active_parts[part] = filesystem.size(self.spark, self._folder(part))

        # Index the previous batch before committing: has() checks only the latest commit and index.
        if self._last["batch"] is not None:
            filesystem.write_text(
                self.spark, self._entry(self._last["batch"]), self._last["part"]
            )
        commit = {"batch": batch_name, "part": part, "live": active_parts}
        filesystem.publish_text(
            self.spark, self._commit_file(self.commits), json.dumps(commit)
        )
        self._last, self.commits = commit, self.commits + 1

    def _part_of(self, batch_name: str) -> str:
        if batch_name == self._last["batch"]:
            return self._last["part"]
        return filesystem.read_text(self.spark, self._entry(batch_name))

    def _count_commits(self) -> int:
        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _read_commit(self, version: int) -> dict:
        return json.loads(filesystem.read_text(self.spark, self._commit_file(version)))

    def _commit_file(self, version: int) -> str:
        return f"{self._path}/commits/{version:012d}.json"

    def _entry(self, batch_name: str) -> str:
        return f"{self._path}/batches/{hashlib.sha256(batch_name.encode()).hexdigest()}"

    def _folder(self, part: str) -> str:
        return f"{self._path}/data/{part}"

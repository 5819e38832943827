"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

A table is a folder of numbered, immutable commits. Each write goes to a new folder and becomes
visible only once its marker file exists. This needs no atomic rename, so it also works on object
stores. A `full` commit replaces the table, and a `plus<N>` commit is a delta on top of commit N.
Assumes a single writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from graphsets.plans.joins import lookup_join
from graphsets.plans.scratch import snapshot
from graphsets.sources import folders

_MARKER = "_COMPLETE"
_COMMIT_NAME = re.compile(
    r"(?P<number>\d{10})-(full|plus(?P<parent>\d+))-batches(?P<batches>\d+)-\w+"
)

# Compact this many delta commits of the same tier into one, so the delta count grows logarithmically.
_MOST_PARTS = 16


@dataclass(frozen=True)
class _Commit:
    number: int
    parent: int | None
    batches: int
    path: str


class Table:
    """A versioned Parquet table with a fixed schema. With `keys`, added rows are upserted by key.

    Writes take an optional streaming `batch_id` for idempotency: an already committed batch is
    skipped, so replaying the last batch after a restart is a no-op. Reads that filter on the
    `partition_by` columns benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = tuple(keys)
        self.partition_by = tuple(partition_by)

    @classmethod
    def open(cls, spark: SparkSession, path: str, keys: Sequence[str] = ()) -> Table:
        """Open an existing table, inferring the schema from its latest commit."""
        live_commits = cls(spark, path, StructType())._live()
        if not live_commits:
            raise FileNotFoundError(f"no complete commit in {path}")
        return cls(spark, path, spark.read.parquet(live_commits[-1].path).schema, keys)

    def exists(self) -> bool:
        """Return whether the table has a complete commit, even an empty one."""
        return bool(self._live())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch, or a later one, has been committed."""
        return batch_id < self.next_batch()

    def next_batch(self) -> int:
        """Return the lowest batch id that a write would not skip."""
        return max((commit.batches for commit in self._live()), default=0)

    def read(self, where: str = "true", keys: str = "true") -> DataFrame:
        """Read the latest version, filtered by `where` and the key-column predicate `keys`; empty without a commit."""
        live_commits = self._live()
        where = f"({where}) AND ({keys})"
        delta_commits = _parts(live_commits)
        base_df = self._scan(
            [commit for commit in live_commits if commit not in delta_commits]
        ).where(where)
        if not delta_commits:
            return base_df
        delta_df = self._added(delta_commits).where(where)
        if delta_commits == live_commits:
            return delta_df
        if self.keys:
            upserted_keys = snapshot(
                self._scan(delta_commits).where(keys).select(*self.keys).distinct()
            )
            base_df = lookup_join(base_df, {self.keys: upserted_keys}, "left_anti")
        return delta_df.unionByName(base_df)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table's contents with `rows`."""
        self._commit(rows, None, batch_id)

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append `rows` as a delta commit, or upsert them if the table has keys, without rewriting the table."""
        self._commit(
            rows, max((commit.number for commit in self._live()), default=0), batch_id
        )
        while len(deltas := _parts(self._live())[-_MOST_PARTS:]) == _MOST_PARTS:
            if (
                deltas[0].number - deltas[0].parent
                > deltas[-1].number - deltas[-1].parent
            ):
                break
            self._commit(self._added(deltas), deltas[0].parent)

    def compact(self) -> None:
        """Rewrite the table as a single full commit, so reads need only a plain scan."""
        self.replace(self.read())

    def discard(self) -> None:
        """Delete all commits written by this process. Commits from earlier runs are left in place."""
        self._remove_own(keep=[])

    def trim(self) -> list[str]:
        """Delete superseded commits written by this process, and return the paths of those left by earlier runs.

        The returned folders are no longer part of the table, so its owner can safely delete them.
        """
        live_paths = [commit.path for commit in self._live()]
        self._remove_own(keep=live_paths)
        return [commit.path for commit in self._all() if commit.path not in live_paths]

    def _commit(
        self, rows: DataFrame, parent: int | None, batch_id: int | None = None
    ) -> None:
        """Write a commit, retaining the previous version for in-flight readers."""
        prev_commits = self._live()
        number, next_batch_id = (
            (prev_commits[-1].number, prev_commits[-1].batches)
            if prev_commits
            else (0, 0)
        )
        if batch_id is not None:
            if batch_id < next_batch_id:
                return
            next_batch_id = batch_id + 1
        commit_type = "full" if parent is None else f"plus{parent}"
        path = folders.unique_folder_path(
            self.path, f"{number + 1:010d}-{commit_type}-batches{next_batch_id}"
        )
        casts = (
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        )
        rows = rows.selectExpr(*casts)
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.partitionBy(*self.partition_by).parquet(path)
        folders.touch(self.spark, folders.join_path(path, _MARKER))
        self._remove_own(keep=[path, *(commit.path for commit in prev_commits)])

    def _all(self) -> list[_Commit]:
        matches = filter(
            None, map(_COMMIT_NAME.fullmatch, folders.list_names(self.spark, self.path))
        )
        return [
            _Commit(
                number=int(match["number"]),
                parent=match["parent"] and int(match["parent"]),
                batches=int(match["batches"]),
                path=folders.join_path(self.path, match[0]),
            )
            for match in matches
        ]

    def _live(self) -> list[_Commit]:
        """Return the latest complete commit and its ancestors, oldest first."""
        live_commits: list[_Commit] = []
        for commit in reversed(self._all()):
            is_needed = not live_commits or commit.number == live_commits[0].parent
            if is_needed and folders.exists(
                self.spark, folders.join_path(commit.path, _MARKER)
            ):
                live_commits.insert(0, commit)
        return live_commits

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if self.partition_by and len(commits) > 1:
            return reduce(DataFrame.union, (self._scan([commit]) for commit in commits))
        df = self.spark.read.schema(self.schema).parquet(
            *(commit.path for commit in commits)
        )
        return df.selectExpr(*self.schema.names)

    def _added(self, delta_commits: list[_Commit]) -> DataFrame:
        """Read the given delta commits, keeping the latest row per key if the table has keys."""
        if len(delta_commits) == 1 or not self.keys:
            return self._scan(delta_commits)
        versions = (
            self._scan([commit]).selectExpr(
                *self.keys, "struct(*) AS _row", f"{commit.number} AS _commit"
            )
            for commit in delta_commits
        )
        latest_df = (
            reduce(DataFrame.union, versions)
            .groupBy(*self.keys)
            .agg(expr("max_by(_row, _commit) AS _row"))
        )
        return latest_df.selectExpr(
            *(
                name if name in self.keys else f"_row.{name}"
                for name in self.schema.names
            )
        )

    def _remove_own(self, keep: list[str]) -> None:
        for commit in self._all():
            if commit.path not in keep:
                folders.remove_if_owned(self.spark, commit.path)


def _parts(commits: list[_Commit]) -> list[_Commit]:
    return [commit for commit in commits if commit.parent is not None]

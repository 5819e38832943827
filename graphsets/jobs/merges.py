"""Tables maintained from a change feed of upserts and deletes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from graphsets.operators.changes import TableRevision, apply_changes, get_latest_changes
from graphsets.plans.joins import lookup_join
from graphsets.plans.scratch import scratch_scope, snapshot
from graphsets.sources.tables import Table

_VERSION_COLUMN_TYPES = {
    "changed_at": "TIMESTAMP_NTZ",
    "change_id": "BIGINT",
    "deleted": "BOOLEAN",
}


class UpsertTable:
    """A table in which the latest change to a `key` replaces all rows with that key.

    Each changed key stores the version of its last applied change, including deletes. A change is
    written only if it is newer than that version, so batches may arrive out of order or be replayed.
    Each merge is one atomic commit: if it is interrupted, the table is unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        version_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _VERSION_COLUMN_TYPES.items()
        )
        self.versions = Table(spark, path, f"{schema}, {version_schema}", keys=[key])
        self._key = key
        self._columns = [
            name
            for name in self.versions.schema.names
            if name not in _VERSION_COLUMN_TYPES
        ]

    def start(self, initial_rows: DataFrame) -> None:
        """Write the initial rows unless the table already exists."""
        if not self.versions.exists():
            self.versions.replace(
                initial_rows.selectExpr(
                    "*", "NULL AS changed_at", "NULL AS change_id", "false AS deleted"
                )
            )

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of changes."""
        with scratch_scope(changes.sparkSession):
            self.versions.add(self._winners(changes, self.versions.read()))

    @contextmanager
    def merging(self, changes: DataFrame) -> Iterator[TableRevision]:
        """Yield the pending revision for a batch, and commit it if the block exits without an error.

        Update any results derived from the table inside the block. After a failure before the commit,
        retrying the batch yields the same revision.
        """
        with scratch_scope(changes.sparkSession):
            versions = self.versions.read()
            latest_changes = snapshot(self._winners(changes, versions))
            current_rows = versions.where("NOT deleted").select(*self._columns)
            yield TableRevision(
                removed=lookup_join(
                    current_rows,
                    {self._key: latest_changes.select(self._key)},
                    "left_semi",
                ).select(*self._columns),
                added=latest_changes.df.where("NOT deleted").select(*self._columns),
                table=apply_changes(current_rows, latest_changes, self._key),
            )
            self.versions.add(latest_changes.df)

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return self.versions.read("NOT deleted").select(*self._columns)

    def _winners(self, changes: DataFrame, versions: DataFrame) -> DataFrame:
        """Return the latest change for each key, if it is newer than the key's stored version."""
        value_columns = [name for name in self._columns if name != self._key]
        version_expr = "struct(changed_at, change_id)"
        stored_versions = versions.where("change_id IS NOT NULL").selectExpr(
            self._key, f"{version_expr} AS decided"
        )
        candidates = get_latest_changes(changes, self._key, value_columns).join(
            stored_versions, self._key, "left"
        )
        return candidates.where(f"decided IS NULL OR {version_expr} > decided").drop(
            "decided"
        )

"""Change data capture (CDC) feeds: `(change_id, <key>, change_type, changed_at, ...)` upserts and deletes.

The change with the greatest `(changed_at, change_id)` wins, regardless of late or duplicate delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.plans.joins import fetch_by_keys, anti_join_keys
from graphsets.plans.scratch import Snapshot

NOT_DELETE = "change_type <> 'delete'"


class TableRevision:
    """The result of applying a batch of changes: the removed rows, the added rows and the updated table."""

    def __init__(self, removed: DataFrame, added: DataFrame, table: DataFrame):
        self.removed = removed
        self.added = added
        self.table = table

    def rows_with(self, column: str, keys: Snapshot) -> DataFrame:
        """Return the rows of the updated table whose `column` value is in `keys`."""
        return fetch_by_keys(self.table.where, column, keys)

    def sizes(self) -> tuple[int, int]:
        """Return the approximate number of changed rows and the table's row count."""
        return self.removed.union(self.added).count(), self.table.count()


def get_latest_changes(
    changes: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the latest change per key as `(<key>, changed_at, change_id, deleted, <value_cols>)`.

    Uses an aggregation rather than a window function, so that hot keys are reduced on
    the map side.
    """
    change_struct = f"struct(changed_at, change_id, NOT ({NOT_DELETE}) AS deleted, {', '.join(value_cols)})"
    return (
        changes.groupBy(key)
        .agg(expr(f"max({change_struct}) AS latest"))
        .select(key, "latest.*")
    )


def apply_changes(df: DataFrame, latest_changes: Snapshot, key: str) -> DataFrame:
    """Apply the output of `get_latest_changes` to `df`, upserting or deleting all rows of each changed key."""
    unchanged_df = anti_join_keys(df, key, latest_changes)
    return unchanged_df.select(*df.columns).union(
        latest_changes.df.where("NOT deleted").select(*df.columns)
    )

"""SQL expressions for `TIMESTAMP_NTZ` values, independent of the session time zone."""

from __future__ import annotations

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_seconds(timestamp: str) -> str:
    """Return SQL for the whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return f"CAST({timestamp} - {_EPOCH} AS BIGINT)"

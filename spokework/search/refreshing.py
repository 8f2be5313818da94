"""Shared refresh helpers for stored indexes: versioning, staleness checks and change reports."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.documents.chunks import CHUNK_KEY
from spokework.sources.snapshots import SnapshotStore


def get_snapshot_version(snapshots: SnapshotStore, as_of: datetime | None) -> int:
    """Return ``as_of`` (default now) in epoch milliseconds, or the latest version + 1 if higher."""
    return max(_to_epoch_millis(as_of), snapshots.latest_number() + 1)


def is_stale(
    snapshots: SnapshotStore, freshness: timedelta, now: datetime | None
) -> bool:
    """Return whether the latest index snapshot is at least as old as ``freshness``."""
    return (
        timedelta(milliseconds=_to_epoch_millis(now) - snapshots.latest_number())
        >= freshness
    )


def diff_chunks(
    old: DataFrame, new: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return each chunk's ``action``, with ``extra_columns`` from ``new`` (null if removed)."""
    before = old.select(*CHUNK_KEY, F.struct("chunk_text").alias("old"))
    after = new.select(*CHUNK_KEY, F.struct("chunk_text").alias("new"), *extra_columns)
    action = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") == F.col("new"), "kept")
        .otherwise("changed")
    )
    joined = before.join(after, list(CHUNK_KEY), "full")
    return joined.select(
        *CHUNK_KEY, action.alias("action"), *after.drop(*CHUNK_KEY, "new").columns
    )


def _to_epoch_millis(dt: datetime | None) -> int:
    """Convert ``dt`` (default now) to epoch milliseconds, treating naive datetimes as UTC."""
    dt = dt or datetime.now(UTC)
    return int(dt.replace(tzinfo=dt.tzinfo or UTC).timestamp() * 1000)

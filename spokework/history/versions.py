"""Historical snapshots of a keyed table, reconstructed from its change feed.

In addition to the columns required by ``spokework.operators.changes``, the feed must have
``statement_id`` and ``changed_at``.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokework.functions.times import timestamp_ntz_literal
from spokework.operators import changes as feeds
from spokework.plans.workspace import generate_unique_name
from spokework.sources import tables

_CDC_METADATA_COLUMNS = ("version", "op", "statement_id", "changed_at")


def snapshot_before_version(
    changes_df: DataFrame, key: Sequence[str], version: int
) -> DataFrame:
    """Return the live rows just before a version, each with the ``version`` that last wrote it."""
    return _state(changes_df.where(F.col("version") < version), key)


def snapshot_before_statement(
    changes_df: DataFrame, key: Sequence[str], statement_id: str
) -> DataFrame:
    """Return the live rows just before a statement. Raise ``LookupError`` if it changed nothing."""
    version = (
        changes_df.where(F.col("statement_id") == statement_id)
        .agg(F.min("version"))
        .first()[0]
    )
    if version is None:
        raise LookupError(f"the feed has no change by statement {statement_id!r}")
    return snapshot_before_version(changes_df, key, version)


def snapshot_at_offset(
    changes_df: DataFrame,
    key: Sequence[str],
    offset: timedelta,
    now: datetime | None = None,
) -> DataFrame:
    """Return the live rows as of ``offset`` before ``now`` (default: the latest change time)."""
    return _state(changes_df.where(~_is_recent(changes_df, offset, now)), key)


def revert(
    spark: SparkSession,
    feed_table: str,
    key: Sequence[str],
    offset: timedelta,
    now: datetime | None = None,
) -> int:
    """Revert to the snapshot from ``offset`` ago by appending a compensating version to the feed.

    Earlier versions remain readable. Returns the new version number.
    """
    changes_df = spark.table(feed_table)
    latest_version, last_changed_at = changes_df.agg(
        F.max("version"), F.max("changed_at")
    ).first()
    if latest_version is None:
        return 1
    now = now or last_changed_at
    value_columns = [
        name
        for name in changes_df.columns
        if name not in (*key, *_CDC_METADATA_COLUMNS)
    ]
    metadata_columns = {
        "version": F.lit(latest_version + 1),
        "statement_id": F.lit(generate_unique_name("revert")),
        "changed_at": timestamp_ntz_literal(now),
    }
    compensating_df = feeds.build_compensating_changes(
        changes_df, key, value_columns, _is_recent(changes_df, offset, now)
    )
    tables.append_rows(compensating_df.withColumns(metadata_columns), feed_table)
    return latest_version + 1


def count_changes(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count inserts, updates, deletes, net row ``growth`` and total ``live_rows`` per version.

    Changes are deduplicated first, so no window partition holds more than one row per version.
    """
    was_live = F.lag(feeds.is_live(), 1, False).over(
        Window.partitionBy(*key).orderBy("version")
    )
    op_by_column = {"inserts": "I", "updates": "U", "deletes": "D"}
    return (
        changes_df.select(*key, "version", "op")
        .distinct()
        .withColumn("growth", feeds.is_live().cast("int") - was_live.cast("int"))
        .groupBy("version")
        .agg(
            *(
                F.count_if(F.col("op") == op).alias(name)
                for name, op in op_by_column.items()
            ),
            F.sum("growth").alias("growth"),
        )
        .withColumn("live_rows", F.sum("growth").over(Window.orderBy("version")))
    )


def describe_versions(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``count_changes`` joined with each version's ``statement_id`` and ``changed_at``."""
    metadata_columns = ["statement_id", "changed_at"]
    by_version = (
        changes_df.select("version", *metadata_columns).distinct().groupBy("version")
    )
    metadata_df = by_version.agg(
        *(F.min(name).alias(name) for name in metadata_columns)
    )
    return metadata_df.join(count_changes(changes_df, key), "version")


def last_drop(changes_df: DataFrame, key: Sequence[str]) -> int | None:
    """Return the latest version that deleted all live rows, if any."""
    drops_df = count_changes(changes_df, key).where(
        (F.col("live_rows") == 0) & (F.col("growth") < 0)
    )
    return drops_df.agg(F.max("version")).first()[0]


def _state(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    return feeds.live_rows(changes_df, key).drop("op", "statement_id", "changed_at")


def _is_recent(
    changes_df: DataFrame, offset: timedelta, now: datetime | None
) -> Column:
    if offset < timedelta(0):
        raise ValueError("offset says how far back to look and cannot be negative")
    now = now or changes_df.agg(F.max("changed_at")).first()[0]
    return (
        F.lit(False)
        if now is None
        else F.col("changed_at") > timestamp_ntz_literal(now - offset)
    )

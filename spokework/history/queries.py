"""History jobs over the trips change feed and the statement log in ``data_dir``."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.functions.times import timestamp_ntz_literal
from spokework.history import statements, versions
from spokework.history.replica import Branch, Replica
from spokework.operators import changes as feeds
from spokework.plans.workspace import new_scratch_path
from spokework.schemas import TRIPS_SCHEMA
from spokework.sources import tables
from spokework.sources.datasets import read_table

TRIP_KEY = ("trip_id",)
TEN_MINUTES = timedelta(minutes=10)


def latest_update_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's latest update among its five most recent statements."""
    return statements.get_latest_statement_per_session(
        read_table(spark, data_dir, "statement_log")
    )


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each trips table version with its statement and counts, for choosing a restore point."""
    versions_df = versions.describe_versions(
        _read_trip_changes(spark, data_dir), TRIP_KEY
    )
    log_df = read_table(spark, data_dir, "statement_log")
    return versions_df.join(
        log_df, versions_df.statement_id == log_df.query_id, "left"
    ).select(
        "version",
        "statement_id",
        "changed_at",
        "query_text",
        "inserts",
        "updates",
        "deletes",
        F.col("live_rows").alias("live_trips"),
    )


def merge_trip_changes(
    spark: SparkSession, data_dir: str, stored_at: date = date(2019, 3, 1)
) -> DataFrame:
    """Materialize the keyed trips table as of a date, then merge the remaining changes into it."""
    changes_df = _read_trip_changes(spark, data_dir)
    replica = Replica(spark, new_scratch_path(spark, "keyed_trips"), TRIP_KEY)
    for batch_filter in (_changed_before(stored_at), ~_changed_before(stored_at)):
        replica.merge(changes_df.where(batch_filter).drop("statement_id", "changed_at"))
    return replica.read()


def restore_before_statement(
    spark: SparkSession,
    data_dir: str,
    statement_id: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Overwrite a table with the trips snapshot before a statement (default: the latest update)."""
    changes_df = _read_trip_changes(spark, data_dir)
    if statement_id is None:
        log_df = read_table(spark, data_dir, "statement_log")
        statement_id = statements.get_latest_applied_statement_id(log_df, changes_df)
    if statement_id is None:
        restored_df = changes_df.limit(0)
    else:
        restored_df = _replace(
            versions.snapshot_before_statement(changes_df, TRIP_KEY, statement_id),
            table,
        )
    undone_statement = F.lit(statement_id).cast("string").alias("undone_statement")
    return restored_df.select("trip_id", "version", undone_statement, *TRIPS_SCHEMA)


def restore_at_offset(
    spark: SparkSession,
    data_dir: str,
    offset: timedelta = TEN_MINUTES,
    now: datetime | None = None,
    table: str | None = None,
) -> DataFrame:
    """Overwrite a table with the trips as of ``offset`` before ``now`` (default: latest change)."""
    snapshot_df = versions.snapshot_at_offset(
        _read_trip_changes(spark, data_dir), TRIP_KEY, offset, now
    )
    return _replace(snapshot_df, table)


def compensating_changes(
    spark: SparkSession, data_dir: str, offset: timedelta = TEN_MINUTES
) -> DataFrame:
    """Append the minimal changes that restore an earlier snapshot to a copy of the change feed."""
    feed_table = f"{tables.create_scratch_database(spark, 'history')}.trip_changes"
    tables.replace_table(_read_trip_changes(spark, data_dir), feed_table)
    version = versions.revert(spark, feed_table, TRIP_KEY, offset)
    appended_df = spark.table(feed_table).where(F.col("version") == version)
    return appended_df.select("trip_id", "version", "op", *TRIPS_SCHEMA)


def recover_dropped(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Overwrite a table with the trips snapshot just before the latest full-table delete."""
    changes_df = _read_trip_changes(spark, data_dir)
    drop_version = versions.last_drop(changes_df, TRIP_KEY)
    if drop_version is None:
        recovered_df = changes_df.limit(0)
    else:
        recovered_df = _replace(
            versions.snapshot_before_version(changes_df, TRIP_KEY, drop_version), table
        )
    return recovered_df.select(
        "trip_id",
        F.lit(drop_version).cast("bigint").alias("drop_version"),
        *TRIPS_SCHEMA,
    )


def branch_overlay(
    spark: SparkSession,
    data_dir: str,
    branched_at: date = date(2019, 3, 1),
    edited_until: date = date(2019, 4, 1),
) -> DataFrame:
    """Read a branch of the trips table by overlaying its stored edits on a pinned base snapshot."""
    changes_df = _read_trip_changes(spark, data_dir)
    base_df = feeds.live_rows(
        changes_df.where(_changed_before(branched_at)), TRIP_KEY
    ).select("trip_id", *TRIPS_SCHEMA)
    branch = Branch(base_df, new_scratch_path(spark, "trips_branch"), TRIP_KEY)
    branch.edit(
        changes_df.where(~_changed_before(branched_at) & _changed_before(edited_until))
    )
    return branch.read().select("trip_id", "origin", *TRIPS_SCHEMA)


def change_feed(
    spark: SparkSession,
    data_dir: str,
    old_at: date = date(2019, 3, 1),
    new_at: date = date(2019, 5, 1),
) -> DataFrame:
    """Return the trips added and removed between two dates, comparing rows without their key."""
    changes_df = _read_trip_changes(spark, data_dir)
    old_df, new_df = (
        feeds.live_rows(changes_df.where(_changed_before(cutoff)), TRIP_KEY).select(
            *TRIPS_SCHEMA
        )
        for cutoff in (old_at, new_at)
    )
    return feeds.diff_rows(old_df, new_df)


def _read_trip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_changes")


def _changed_before(cutoff: date) -> Column:
    return F.col("changed_at") < timestamp_ntz_literal(cutoff)


def _replace(snapshot_df: DataFrame, table: str | None) -> DataFrame:
    spark = snapshot_df.sparkSession
    table = table or f"{tables.create_scratch_database(spark, 'history')}.trips"
    tables.replace_table(snapshot_df, table)
    return spark.table(table)

"""Tests for replicas, restores and journaled tables."""

import os
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokework.history import queries, versions
from spokework.history.journal import JournaledTable
from spokework.history.replica import Branch, Replica
from spokework.operators import changes as feeds
from spokework.sources import tables
from spokework.sources.datasets import read_table
from spokework.sources.snapshots import SnapshotStore
from tests.support import assert_same_rows

_CHANGE_FEED_SCHEMA = "id int, version int, op string, value int"
_ORIGINAL_ROWS = [(1, "a"), (1, "a"), (None, None)]


def test_replica_converges_regardless_of_order_and_batching(spark, tmp_path):
    rng = random.Random(3)
    changes = [
        (key, version, rng.choice("IUD"), rng.choice([None, version]))
        for key in range(200)
        for version in rng.sample(range(20), 2)
    ]
    rng.shuffle(changes)
    replica, merged = Replica(spark, str(tmp_path), ["id"]), []
    for start, end in ((0, 300), (300, 305), (298, 308), (0, 0), (308, 400), (0, 4)):
        batch = changes[start:end]
        replica.merge(spark.createDataFrame(batch, _CHANGE_FEED_SCHEMA))
        merged += batch
        latest = {
            change[0]: change for change in sorted(merged, key=lambda change: change[1])
        }
        expected = [
            (key, version, value)
            for key, version, op, value in latest.values()
            if op != "D"
        ]
        assert_same_rows(replica.read(), expected)
    # Only the two large batches should have rewritten the base snapshot.
    assert list(SnapshotStore(spark, f"{tmp_path}/base").published()) == [0, 4]


def test_branch_stores_only_its_own_edits(spark, tmp_path):
    branch = Branch(
        spark.range(3).selectExpr("int(id)", "0 AS value"), str(tmp_path), ["id"]
    )
    assert branch.read().count() == 3
    branch.edit(
        spark.createDataFrame(
            [(0, 1, "D", None), (1, 2, "U", None)], _CHANGE_FEED_SCHEMA
        )
    )
    branch.edit(
        spark.createDataFrame([(1, 1, "U", 5), (7, 1, "I", 7)], _CHANGE_FEED_SCHEMA)
    )
    assert_same_rows(branch.read(), [(1, None, "edit"), (2, 0, "base"), (7, 7, "edit")])
    assert SnapshotStore(spark, str(tmp_path)).read().count() == 3


def test_revert_restores_earlier_snapshot_and_preserves_history(
    spark, data_dir, database
):
    changes_df = read_table(spark, data_dir, "trip_changes")
    feed_table, keys = f"{database}.feed", ["trip_id"]
    tables.replace_table(changes_df, feed_table)
    version = versions.revert(spark, feed_table, keys, timedelta(days=100))
    expected = versions.snapshot_at_offset(changes_df, keys, timedelta(days=100)).drop(
        "version"
    )
    assert_same_rows(
        feeds.live_rows(spark.table(feed_table), keys).select(*expected.columns),
        expected,
    )
    assert_same_rows(
        spark.table(feed_table).where(F.col("version") < version), changes_df
    )


def test_restore_overwrites_target_table(spark, make_tables, database):
    start = datetime(2019, 3, 10, 1, 55)
    table = f"{database}.trips"
    input_dir = make_tables(
        trip_changes=[
            {
                "trip_id": 1,
                "version": n,
                "op": "U",
                "statement_id": f"s{n}",
                "changed_at": time,
            }
            for n, time in enumerate(start + timedelta(minutes=m) for m in (0, 10, 20))
        ]
    )
    queries.restore_at_offset(spark, input_dir, table=table)
    assert [row.version for row in spark.table(table).collect()] == [1]
    queries.restore_before_statement(spark, input_dir, "s1", table)
    with pytest.raises(LookupError):
        queries.restore_before_statement(spark, input_dir, "unknown", table)
    assert [row.version for row in spark.table(table).collect()] == [0]
    assert queries.restore_at_offset(
        spark, input_dir, timedelta(microseconds=1), start
    ).isEmpty()
    assert queries.restore_before_statement(spark, input_dir).isEmpty()
    assert queries.recover_dropped(spark, input_dir).isEmpty()


@pytest.fixture
def table(spark, database):
    tables.create_table(spark, f"{database}.t", "n int, name string DEFAULT 'new'")
    tables.append_rows(
        spark.createDataFrame(_ORIGINAL_ROWS, "n int, name string"), f"{database}.t"
    )
    return JournaledTable(spark, f"{database}.t")


def test_update_rollback_is_zero_copy_and_reversible(spark, table):
    original_files = sorted(table.read().inputFiles())
    update_id = table.update({"n": F.lit("7")}, where=F.col("name") == "a")
    updated_rows = [(7, "a"), (7, "a"), (None, None)]
    assert_same_rows(table.read(), updated_rows)
    assert_same_rows(table.changes_since(update_id), [(1, "a", -2), (7, "a", 2)])
    restore_id = table.restore_before(update_id)
    assert sorted(table.read().inputFiles()) == original_files
    table.restore_before(restore_id)
    table.insert(spark.sql("SELECT 9 AS n"))
    assert_same_rows(table.read(), [*updated_rows, (9, "new")])
    with pytest.raises(LookupError):
        table.restore_before("unknown")


def test_point_in_time_restore_across_inserts_and_updates(spark, table):
    timestamps = [datetime.now(UTC)]
    insert_id = table.insert(spark.sql("SELECT 9 AS n"))
    assert_same_rows(table.changes_since(insert_id), [(9, "new", 1)])
    timestamps.append(datetime.now(UTC))
    table.update({"n": F.lit(0)})
    table.restore_at(timedelta(0))
    assert_same_rows(table.read().select("n"), [(0,)] * 4)
    table.restore_at(timestamps[1])
    assert_same_rows(table.read(), [*_ORIGINAL_ROWS, (9, "new")])
    table.restore_at(timestamps[0])
    assert_same_rows(table.read(), _ORIGINAL_ROWS)


def test_history_ignores_file_modification_times(spark, table, database):
    clone = table.clone(f"{database}.clone")
    insert_id = table.insert(spark.sql("SELECT 9 AS n"))
    root_dir = Path(tables.get_table_root_dir(spark, table.name).removeprefix("file:"))
    for mtime in (1_000, 4_000_000_000):
        for path in root_dir.rglob("*"):
            os.utime(path, (mtime, mtime))
        assert_same_rows(clone.read(), _ORIGINAL_ROWS)
        assert_same_rows(table.before(insert_id), _ORIGINAL_ROWS)
        assert_same_rows(table.changes_since(insert_id), [(9, "new", 1)])


def test_cloning_empty_table_does_not_modify_source(spark, database):
    tables.create_table(spark, f"{database}.t", "n int")
    clone = JournaledTable(spark, f"{database}.t").clone(f"{database}.clone")
    assert clone.read().dtypes == [("n", "int")] and clone.read().isEmpty()
    clone.insert(spark.sql("SELECT 1 AS n"))
    spark.catalog.refreshTable(f"{database}.t")
    assert clone.read().count() == 1 and not spark.table(f"{database}.t").inputFiles()


def test_clone_shares_data_files_but_isolates_writes(spark, table, database):
    clone = table.clone(f"{database}.clone")
    assert sorted(clone.read().inputFiles()) == sorted(table.read().inputFiles())
    table.insert(spark.sql("SELECT 2 AS n"))
    assert_same_rows(clone.read(), _ORIGINAL_ROWS)
    clone.restore_before(clone.update({"n": F.lit(0)}))
    clone.insert(spark.sql("SELECT 3 AS n"))
    assert_same_rows(clone.read(), [*_ORIGINAL_ROWS, (3, "new")])
    assert_same_rows(table.read(), [*_ORIGINAL_ROWS, (2, "new")])

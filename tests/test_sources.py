"""Tests for file I/O, snapshots, catalog tables and the shared directory."""

import gzip
import random
from datetime import datetime
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from spokework.plans import workspace
from spokework.plans.workspace import get_shared_dir
from spokework.sources import file_names, files, folders, tables
from spokework.sources.json_files import split_json_files
from spokework.sources.snapshots import SnapshotStore
from tests.support import assert_same_rows, make_input_df


def _write(spark, stage_dir, path, content):
    row = {
        "file_path": path,
        "content": content,
        "modified_at": datetime(2019, 3, 10, 2, 30),
    }
    files.write_files(make_input_df(spark, "stage_files", [row]), str(stage_dir))


def test_files_round_trip_with_special_characters_in_directory_name(spark, tmp_path):
    stage_dir = tmp_path / "csv 置き場 100%"
    _write(spark, stage_dir, "a/b.txt.gz", "é\n")
    (stored_file,) = stage_dir.glob("*/a/b.txt.gz")
    assert gzip.decompress(stored_file.read_bytes()).decode() == "é\n"
    assert_same_rows(
        files.read_text_files(spark, str(stage_dir)), [("a/b.txt.gz", "é\n")]
    )
    assert files.read_text_files(spark, str(stage_dir), ".*csv.*").isEmpty()
    assert files.list_files(spark, str(stage_dir)).first().modified_at == datetime(
        2019, 3, 10, 2, 30
    )


def test_write_files_is_idempotent_and_prevents_overwrite_and_path_traversal(
    spark, tmp_path
):
    for _ in range(2):
        _write(spark, tmp_path / "stage", "a", "first")
    with pytest.raises(PythonException, match="exists with other content"):
        _write(spark, tmp_path / "stage", "a", "second")
    _write(spark, tmp_path / "stage", "../../outside", "inside")
    assert [path.name for path in tmp_path.iterdir()] == ["stage"]
    files_df = files.read_text_files(spark, f"{tmp_path}/stage")
    assert_same_rows(files_df, [("a", "first"), ("../../outside", "inside")])


def test_path_encoding_round_trips_and_produces_valid_non_hidden_names(spark):
    rng = random.Random(1)
    parts = [*"/._%-:+*~\n𠮷", "%2F", ".bz2", "._COPYING_", "字" * 50, "x" * 59]
    paths = ["".join(rng.choices(parts, k=n % 14)) for n in range(2_000)]
    rows = [(path, file_names.stored_path(path, 32)) for path in paths]
    assert all(
        0 < len(name.encode()) <= 255
        for _, stored in rows
        for name in stored.split("/")
    )
    stored_col = F.col("stored")
    is_invalid = file_names.is_hidden(stored_col) | (
        file_names.decode_stored_path(stored_col) != F.col("given")
    )
    assert (
        spark.createDataFrame(rows, "given string, stored string")
        .where(is_invalid)
        .collect()
        == []
    )


def test_split_json_files_can_preserve_outer_array(spark):
    staged_df = make_input_df(
        spark, "stage_files", [{"file_path": "a", "content": "[1, 2]"}]
    )
    values_df = split_json_files(staged_df, strip_outer_array=False)
    assert_same_rows(values_df.selectExpr("to_json(v)"), [("[1,2]",)])


def test_failed_publish_preserves_previous_snapshot(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        snapshots.read()
    snapshots.write(spark.range(1))
    with pytest.raises(RuntimeError), snapshots.publishing() as path:
        spark.range(5, 6).write.parquet(f"{path}/rows")
        raise RuntimeError("lost half-way")
    assert_same_rows(snapshots.read(), [(0,)])
    snapshots.write(snapshots.read().selectExpr("id + 1 AS id"))
    assert_same_rows(snapshots.read(), [(1,)])
    assert_same_rows(snapshots.read_all(), [(0,), (1,)])


def test_snapshots_are_ordered_by_version_not_creation_time(spark, tmp_path):
    snapshots = SnapshotStore(spark, f"{tmp_path}/[odd] name")
    for version in (9, 100, 2, 11):
        with snapshots.publishing(version):
            pass
    assert snapshots.latest_number() == 100
    assert list(snapshots.published()) == [2, 9, 11, 100]


def test_column_defaults_apply_before_and_after_truncate(spark, database):
    table = f"{database}.t"
    tables.create_table(
        spark, table, "id bigint, note string, kind string DEFAULT 'plain'"
    )
    for _ in range(2):
        tables.append_rows(spark.range(1), table)
        assert_same_rows(spark.table(table), [(0, None, "plain")])
        tables.truncate_table(spark, table)
        assert spark.table(table).isEmpty()


def test_share_reflects_self_referencing_table_replace(spark, database):
    table = f"{database}.t"
    consumer_db = tables.create_scratch_database(spark, "test")
    tables.replace_table(spark.range(2), table)
    tables.share_objects(spark, [table], consumer_db)
    assert_same_rows(spark.table(f"{consumer_db}.t"), [(0,), (1,)])
    tables.replace_table(spark.table(table).selectExpr("id + 5 AS id"), table)
    tables.append_rows(spark.range(1), table)
    assert_same_rows(spark.table(f"{consumer_db}.t"), [(0,), (5,), (6,)])


def test_truncate_rejects_managed_table(spark, database):
    spark.range(1).write.saveAsTable(f"{database}.theirs")
    with pytest.raises(ValueError, match="managed"):
        tables.truncate_table(spark, f"{database}.theirs")
    assert spark.table(f"{database}.theirs").count() == 1


def test_bind_parameters_prevent_sql_injection(spark):
    # Synthetic SQL injection payload that would alter the statement if interpolated.
    values = ["x' OR '1'='1 %_", datetime(2019, 3, 10, 2, 30)]
    assert_same_rows(tables.run_sql(spark, "SELECT ?, ?", values), [values])


def _make_mock_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return Mock(sparkContext=context, conf=conf)


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert (
        get_shared_dir(
            _make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///s/"})
        )
        == "hdfs:///s"
    )
    local_session = _make_mock_session("local[2]", {})
    assert get_shared_dir(local_session) == get_shared_dir(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(_make_mock_session("yarn", {}))


def test_mounted_shared_dir_must_be_readable_by_executors(spark, tmp_path, monkeypatch):
    workspace._validate_shared_dir(spark, f"{tmp_path}/mounted")
    monkeypatch.setattr(folders, "write_text", lambda *_: None)
    with pytest.raises(RuntimeError, match="not mounted"):
        workspace._validate_shared_dir(spark, f"file:{tmp_path}/elsewhere")

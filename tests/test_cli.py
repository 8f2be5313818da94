"""Tests for the command-line interface."""

import pytest

from spokework.cli import main
from spokework.operators.inference import Model
from tests.support import assert_same_rows

ECHO = Model("echo", list)


def test_query_command_accepts_options_and_model_import_path(
    spark, make_tables, tmp_path
):
    data_dir = make_tables(reviews=[{"review_id": 1, "review_text": "fine"}])
    options = ["--instruction", "Say: ", "--model", f"{__name__}:ECHO"]
    main(
        [
            "batch_complete",
            "--data-dir",
            data_dir,
            *options,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), [(1, "ok", "Say: fine", None)]
    )


def test_load_command_accepts_folder_pattern_and_table(spark, database, tmp_path):
    (tmp_path / "a.csv").write_text("60\n")
    (tmp_path / "b.txt").write_text("70\n")
    main(
        [
            "load_trips",
            f"--folder={tmp_path}",
            f"--table={database}.t",
            "--pattern=.*csv",
        ]
    )
    assert_same_rows(spark.table(f"{database}.t").select("tripduration"), [(60,)])


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "hourly_trip_stats" in capsys.readouterr().out

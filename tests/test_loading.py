"""Tests for the file loaders, checked against pure-Python reference readers."""

import gzip
import hashlib
import json
import re
from collections import Counter
from contextlib import suppress
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from spokework.loading import queries, trips
from spokework.loading.headed_csv import infer_merged_schema, load_reviews
from spokework.loading.stages import unpack_stage
from spokework.loading.weather import load_weather
from spokework.loading.weather_summary import summarize_files
from spokework.plans.session import setting
from spokework.schemas import REVIEWS_SCHEMA
from spokework.sources import files, tables
from spokework.sources.delimited import CsvFormat
from spokework.weather.queries import weather_observations
from tests import plain_readers as plain
from tests.support import assert_same_rows, make_input_df


def test_trip_load_ingests_valid_records_from_matching_files(spark, data_dir, given):
    loaded_df = queries.load_trips_csv(spark, data_dir)
    assert loaded_df.dtypes == list(trips.LOADED_COLUMNS.items())
    assert_same_rows(
        loaded_df, [row for row in plain.read_valid_trips(given) if "csv" in row[0]]
    )


def test_rejected_records_include_location_raw_line_and_reason(spark, data_dir, given):
    rejected_rows = queries.rejected_trip_records(spark, data_dir).collect()
    expected = [
        record[:3] for record in plain.read_trip_records(given) if not record.values
    ]
    assert_same_rows([row[:3] for row in rejected_rows], expected)
    reasons = {row.line: row.reason for row in rejected_rows}
    assert reasons['66,,,,"never closed'] == "broken quoting"
    assert reasons["70,2019-02-29 00:00:00"] == "starttime is not of type timestamp_ntz"


def test_validation_reports_expected_load_counts_per_file(spark, data_dir, given):
    records = list(plain.read_trip_records(given))
    expected = []
    for path, _ in plain.get_staged_files(given, "trips"):
        file_records = [record for record in records if record.file_path == path]
        field_counts = [record.fields for record in file_records if record.values]
        bad_lines = [record.line_no for record in file_records if not record.values]
        ragged_counts = sum(n < 16 for n in field_counts), sum(
            n > 16 for n in field_counts
        )
        expected.append(
            (
                path,
                len(file_records),
                len(field_counts),
                len(bad_lines),
                *ragged_counts,
                min(bad_lines, default=None),
            )
        )
    assert_same_rows(queries.validate_trip_files(spark, data_dir), expected)


def test_reload_truncates_table_before_loading(spark, data_dir, given):
    def summarize(phase, rows):
        start_times = [row[3] for row in rows if row[3]]
        time_range = min(start_times, default=None), max(start_times, default=None)
        return (
            phase,
            len(rows),
            len({r[0] for r in rows}),
            sum(r[2] or 0 for r in rows),
            *time_range,
        )

    all_trips = plain.read_valid_trips(given)
    csv_trips = [row for row in all_trips if "csv" in row[0]]
    expected = [
        summarize("loaded", csv_trips),
        summarize("truncated", []),
        summarize("reloaded", all_trips),
    ]
    assert_same_rows(queries.reload_trips(spark, data_dir), expected)


def test_line_numbers_are_correct_across_file_splits(spark, database, tmp_path):
    line_numbers = [n for n in range(1, 3_001) if n % 7]
    (tmp_path / "big.csv").write_text(
        "".join(f"{n}\n" if n % 7 else "\n" for n in range(1, 3_001))
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        trips.load_trips(spark, str(tmp_path), f"{database}.trips")
    loaded_df = spark.table(f"{database}.trips")
    assert len(loaded_df.inputFiles()) > 5
    assert_same_rows(
        loaded_df.select("line_no", "tripduration"), zip(line_numbers, line_numbers)
    )


def test_large_gzip_file_is_parsed_in_parallel(spark, database, tmp_path):
    text = "".join(
        f"{n},,,,{hashlib.sha512(b'%d' % n).hexdigest()}\n" for n in range(20_000)
    )
    (tmp_path / "big.csv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "small.csv").write_text("0\n1\n")
    trips.load_trips(spark, str(tmp_path), f"{database}.trips")
    loaded_df = spark.table(f"{database}.trips")
    lines_df = files.with_line_ids(files.read_lines(spark, str(tmp_path), ".*gz"))
    num_partitions = lines_df.select(F.spark_partition_id()).distinct().count()
    assert num_partitions >= spark.sparkContext.defaultParallelism
    assert (
        loaded_df.count()
        == loaded_df.where("line_no = tripduration + 1").count()
        == 20_002
    )


def test_files_not_matching_pattern_are_not_opened(spark, database, tmp_path):
    (tmp_path / "good.csv").write_text("1|||2|'a|b'|-\n")
    # Deliberately corrupt: reading this as gzip would fail the job.
    (tmp_path / "damaged.gz").write_bytes(b"not gzip")
    custom_format = CsvFormat(delimiter="|", quote="'", null_texts=("", "-"))
    trips.load_trips(spark, str(tmp_path), f"{database}.trips", ".*csv", custom_format)
    (loaded_row,) = spark.table(f"{database}.trips").collect()
    assert loaded_row[:8] == ("good.csv", 1, 1, None, None, 2, "a|b", None)


@pytest.mark.parametrize(
    ("load", "good", "bad"),
    [
        (trips.load_trips, "1", "x"),
        (load_weather, "{}", "{"),
        (load_reviews, "RATING\n5", ""),
    ],
)
def test_incremental_load_ingests_only_new_files(
    spark, database, tmp_path, load, good, bad
):
    # Synthetic inputs: each run gets one valid file and one that yields no rows.
    for name in ("first", "second"):
        (tmp_path / name).write_text(good)
        (tmp_path / f"bad {name}").write_text(bad)
        load(spark, str(tmp_path), f"{database}.t")
    assert_same_rows(
        spark.table(f"{database}.t").select("file_path"), [("first",), ("second",)]
    )
    assert not bad or spark.table(f"{database}.t_rejected").count() == 2


@pytest.mark.parametrize(
    ("load", "text"),
    [(trips.load_trips, "1"), (load_weather, "{}"), (load_reviews, "RATING\n5")],
)
def test_load_skips_processed_files_and_rejects_hidden_files(
    spark, database, tmp_path, load, text
):
    hidden_files = ["_b.csv", ".c.csv", "_late/d.csv", "10:00.csv"]
    (tmp_path / "_late").mkdir()
    for name in hidden_files:
        (tmp_path / name).write_text(text)
    for name in ("it's 1%.gz", "2.gz"):
        (tmp_path / name).write_bytes(gzip.compress(text.encode()))
        load(spark, str(tmp_path), f"{database}.t")
        # Corrupt the loaded file so that reopening it would fail the job.
        (tmp_path / name).write_bytes(b"not gzip")
    load(spark, str(tmp_path), f"{database}.t")
    assert_same_rows(
        spark.table(f"{database}.t").select("file_path"), [("it's 1%.gz",), ("2.gz",)]
    )
    assert_same_rows(
        spark.table(f"{database}.t_rejected").select("file_path"), zip(hidden_files)
    )


def test_load_resumes_without_duplicates_after_post_append_crash(
    spark, database, tmp_path, monkeypatch
):
    table = f"{database}.t"
    original_append = tables.append_rows

    def append_and_fail(df, target):
        original_append(df, target)
        if target == table:
            raise RuntimeError("simulated crash")

    for name in "abcd":
        (tmp_path / name).write_text("1\nbad")
        with monkeypatch.context() as patch, suppress(RuntimeError):
            if name == "b":
                patch.setattr(tables, "append_rows", append_and_fail)
            trips.load_trips(spark, str(tmp_path), table)
    for name in (table, f"{table}_rejected"):
        assert_same_rows(spark.table(name).select("file_path"), zip("abcd"))


def test_very_long_json_value_does_not_drop_row(spark, make_tables):
    text = json.dumps({"station": 72502, "note": "x" * 21_000_000, "temp": 1.5})
    metadata = {"stage_name": "weather", "modified_at": datetime(2019, 3, 1)}
    input_dir = make_tables(
        weather_json=[{"v": text}],
        stage_files=[{**metadata, "file_path": "a", "content": text}],
    )
    assert_same_rows(
        queries.load_weather_json(spark, input_dir).select("station"), [("72502",)]
    )
    assert_same_rows(weather_observations(spark, input_dir).select("temp"), [(1.5,)])


def test_schema_inference_handles_wide_files(spark):
    upload = {"file_path": "wide", "content": ",".join(f"c{n}" for n in range(1_200))}
    assert (
        len(infer_merged_schema(make_input_df(spark, "stage_files", [upload]))) == 1_200
    )


@pytest.mark.parametrize(
    "marks", [{"delimiter": ""}, {"delimiter": "||"}, {"escape": '"'}]
)
def test_csv_format_requires_distinct_single_characters(marks):
    with pytest.raises(ValueError):
        CsvFormat(**marks)


def test_weather_load_preserves_full_json_elements(spark, data_dir, given):
    def normalize_json(text):
        value = json.loads(
            text, parse_int=float, parse_float=lambda digits: float(digits) + 0.0
        )
        return json.dumps(value, sort_keys=True)

    loaded_rows = queries.load_weather_json(spark, data_dir).collect()
    expected = [
        (
            path,
            normalize_json(json.dumps(e)),
            *(plain.get_json_field(e, k) for k in ("station", "obsTime")),
        )
        for path, e in plain.read_weather_elements(given)
    ]
    assert_same_rows(
        [(row[0], normalize_json(row.v), *row[2:]) for row in loaded_rows], expected
    )


def test_review_load_maps_columns_by_per_file_header(spark, data_dir, given):
    expected = []
    for path, content in plain.get_staged_files(given, "reviews"):
        records = plain.parse_upload_records(content)
        for record in records[1:]:
            fields = dict(zip(map(str.lower, records[0]), record))
            expected.append(
                (
                    path,
                    *(
                        plain.cast_lossless(fields.get(c), REVIEWS_SCHEMA[c])
                        for c in REVIEWS_SCHEMA
                    ),
                )
            )
    assert_same_rows(queries.load_reviews_csv(spark, data_dir), expected)


def test_inferred_types_are_compatible_with_all_values(spark, data_dir, given):
    type_checks = {
        "integer": lambda text: re.fullmatch("[+-]?[0-9]+", text),
        "float": lambda text: plain.cast_lossless(text, "double") is not None,
        "date": lambda text: plain.cast_lossless(text, "date"),
    }
    expected = []
    for path, content in plain.get_staged_files(given, "reviews"):
        header, *records = plain.parse_upload_records(content) or [[]]
        for index, name in enumerate(header):
            values = [
                record[index] for record in records if any(record[index : index + 1])
            ]
            valid_types = [
                dtype
                for dtype, check in type_checks.items()
                if values and all(map(check, values))
            ]
            expected.append(
                (path, index + 1, name, [*valid_types, "string"][0], len(values))
            )
    assert_same_rows(queries.detect_review_schema(spark, data_dir), expected)


def test_inferred_schema_is_lossless_across_files(spark, make_tables):
    contents = [
        "ID,the score,Day,note.x\n1,2,2019-03-10,2019-03-10",
        "the score,id,note.x\n.5,2,3",
    ]
    uploads = [
        {"file_path": "f", "stage_name": "reviews", "content": text}
        for text in contents
    ]
    loaded_df = queries.csv_infer_schema(spark, make_tables(stage_files=uploads))
    assert loaded_df.columns == ["file_path", "id", "the score", "day", "note.x"]
    expected = [
        ("f", 1, 2.0, date(2019, 3, 10), "2019-03-10"),
        ("f", 2, 0.5, None, "3"),
    ]
    assert_same_rows(loaded_df, expected)


def test_malformed_weather_files_are_rejected(spark, data_dir, given):
    staged_files = plain.get_staged_files(given, "weather")
    malformed = [
        (path,)
        for path, content in staged_files
        if plain.parse_json_values(content) is None
    ]
    assert_same_rows(
        queries.rejected_weather_files(spark, data_dir).drop("reason"), malformed
    )


def _expected_staged_summary(given):
    def get_hour_key(timestamp):
        return timestamp and (timestamp.date(), timestamp.hour)

    trips_per_hour = Counter(
        get_hour_key(row[3]) for row in plain.read_valid_trips(given) if row[3]
    )
    trips_per_condition = Counter()
    for _, element in plain.read_weather_elements(given):
        timestamp, station, *_, conditions = plain.parse_observation(element)[:7]
        if station == "72502" and conditions is not None:
            trips_per_condition[conditions] += trips_per_hour[get_hour_key(timestamp)]
    return (+trips_per_condition).items()


def test_weather_summary_counts_staged_trips_per_condition(spark, data_dir, given):
    assert_same_rows(
        queries.files_to_weather_summary(spark, data_dir),
        _expected_staged_summary(given),
    )


def test_weather_summary_is_idempotent(spark, data_dir, given, database):
    stage_dirs = [
        unpack_stage(spark, data_dir, stage) for stage in ("trips", "weather")
    ]
    weather_db = tables.create_scratch_database(spark, "test")
    for _ in range(2):
        summary_table = summarize_files(spark, *stage_dirs, database, weather_db)
    assert_same_rows(spark.table(summary_table), _expected_staged_summary(given))

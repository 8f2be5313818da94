"""Tests for streaming ingestion, bounded counter state and failure recovery."""

import time
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from spokework.operators.inference import Model
from spokework.search.answers import CONTEXT_ATTRIBUTES
from spokework.search.vectors import VectorCorpus
from spokework.sources.snapshots import SnapshotStore
from spokework.streaming import ingest, queries, summaries
from spokework.streaming.followers import start_question_answering
from spokework.streaming.replay import RowReplaySource, replay
from spokework.trips import stats
from tests import plain_readers as plain
from tests.support import assert_same_rows, make_input_df


def test_streaming_trip_ingest_matches_batch_load(spark, data_dir, given):
    assert_same_rows(
        queries.ingest_trips_stream(spark, data_dir), plain.read_valid_trips(given)
    )


def test_streaming_weather_ingest_parses_every_object_to_typed_row(
    spark, data_dir, given
):
    objects = [
        (path, e)
        for path, e in plain.read_weather_elements(given)
        if isinstance(e, dict)
    ]
    expected = [(path, *plain.parse_observation(element)) for path, element in objects]
    assert_same_rows(queries.ingest_weather_stream(spark, data_dir), expected)


def test_busy_station_estimates_are_within_error_bounds(spark, make_tables):
    ride_counts = Counter({None: 300, "at the bar": 60, "below": 47})
    ride_counts.update(f"rare {n}" for n in range(12_000 - ride_counts.total()))
    input_dir = make_tables(
        trips=[{"start_station_name": name} for name in ride_counts.elements()]
    )
    estimates = queries.approx_busy_stations(spark, input_dir).collect()
    assert {row.station for row in estimates} == {None, "at the bar"}
    for row in estimates:
        assert row.total_trips == 12_000
        assert 0 <= ride_counts[row.station] - row.estimated_rides <= 6


def test_station_counter_state_is_bounded_for_high_cardinality_keys(spark, tmp_path):
    trips_df = spark.range(900).selectExpr(
        "string(if(id < 400, 0, id)) AS start_station_name"
    )
    source = RowReplaySource(trips_df)
    replay(
        lambda: summaries.count_busy_stations(source.stream(), str(tmp_path), None, 5),
        source,
    )
    counters = dict(SnapshotStore(spark, str(tmp_path)).read().collect())
    assert len(counters) <= 5 and 400 - 900 / 6 <= counters["0"] <= 400


@pytest.fixture(params=["before publishing", "after publishing"])
def crash(request, monkeypatch):
    """Return a function that runs a stream and fails its micro-batch before or after publishing."""
    original_write = SnapshotStore.write

    def failing_write(*args, **kwargs):
        if request.param == "after publishing":
            original_write(*args, **kwargs)
        raise RuntimeError("simulated crash")

    def run_with_failure(start_query):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(SnapshotStore, "write", failing_write)
            start_query().awaitTermination()

    return run_with_failure


def test_hourly_stats_count_retried_batch_exactly_once(spark, tmp_path, crash):
    hours = [None, *(datetime(2019, 3, 10, hour) for hour in (1, 2, 2, 2)), None]
    trips_df = make_input_df(
        spark, "trips", [{"starttime": hour, "tripduration": 60} for hour in hours]
    )
    source = RowReplaySource(trips_df.coalesce(1))

    def start_query():
        return summaries.maintain_hourly_stats(source.stream(), str(tmp_path), None)

    for batch_id in range(source.count):
        source.deliver(batch_id)
        if batch_id == 1:
            crash(start_query)
        start_query().awaitTermination()
    assert_same_rows(
        SnapshotStore(spark, str(tmp_path)).read(), stats.hourly_stats(trips_df)
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_ingest_loads_each_file_exactly_once_after_crash(spark, tmp_path, crash):
    (landing_dir := tmp_path / "inbox").mkdir()
    (landing_dir / "a.csv").write_text("1\nbad\n")

    def start_query():
        return ingest.ingest_trips(spark, str(landing_dir), f"{tmp_path}/table", None)

    crash(start_query)
    start_query().awaitTermination()
    store = SnapshotStore(spark, f"{tmp_path}/table")
    assert_same_rows(store.read_all().select("file_path", "line_no"), [("a.csv", 1)])
    assert_same_rows(store.read_all("rejected").select("line_no", "line"), [(2, "bad")])


def test_replayed_batch_does_not_repeat_model_calls(spark, tmp_path, crash):
    call_log = tmp_path / "calls"

    def generate_responses(prompts):
        with call_log.open("a") as file:
            file.write("." * len(prompts))
        return ["yes"] * len(prompts)

    # Two synthetic chat questions.
    rows = [
        {"question_id": n, "question": text} for n, text in enumerate(["Why?", "How?"])
    ]
    source = RowReplaySource(make_input_df(spark, "questions", rows), count=1)
    corpus = VectorCorpus(make_input_df(spark, "terms_chunks", []), CONTEXT_ATTRIBUTES)

    def start_query():
        return start_question_answering(
            source.stream(),
            corpus,
            Model("m", generate_responses),
            f"{tmp_path}/t",
            None,
        )

    source.deliver(0)
    crash(start_query)
    start_query().awaitTermination()
    assert_same_rows(
        SnapshotStore(spark, f"{tmp_path}/t").read_all().select("answer"),
        [("yes",)] * 2,
    )
    assert call_log.read_text() == ".."


def test_backlog_is_split_into_batches_and_hidden_file_is_rejected_once(
    spark, tmp_path
):
    (landing_dir := tmp_path / "inbox").mkdir()
    for name in ("a", "b", "c", "_d"):
        (landing_dir / name).write_text("1234\n")
    ingest.ingest_trips(
        spark, str(landing_dir), f"{tmp_path}/t", None, batch_bytes=10
    ).awaitTermination()
    store = SnapshotStore(spark, f"{tmp_path}/t")
    assert list(store.published()) == [0, 1]
    assert_same_rows(store.read_all().select("file_path"), zip("abc"))
    assert_same_rows(
        store.read_all("rejected").select("file_path", "line_no"), [("_d", None)]
    )


def test_running_stream_ingests_new_files_on_trigger_interval(spark, tmp_path):
    (landing_dir := tmp_path / "inbox").mkdir()
    store = SnapshotStore(spark, f"{tmp_path}/table")
    query = ingest.ingest_weather(
        spark, str(landing_dir), store.folder, timedelta(milliseconds=200)
    )
    try:
        # Synthetic input: one valid JSON file and one truncated file.
        for batch_id, content in enumerate(['[{"station": 1}]', "[{"]):
            (tmp_path / "draft").write_text(content)
            (tmp_path / "draft").rename(landing_dir / f"{batch_id}.json")
            deadline = time.monotonic() + 120
            while store.latest_number() < batch_id and time.monotonic() < deadline:
                query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        store.read_all().select("file_path", "station_id"), [("0.json", "1")]
    )
    assert_same_rows(store.read_all("rejected").select("file_path"), [("1.json",)])

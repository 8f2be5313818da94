"""Backfills that run the streaming jobs over the input tables in ``data_dir``.

Each backfill replays a full table through its job in several increments. The job stops after each
increment and resumes from its checkpoint, and the final output table is returned.
"""

from pyspark.sql import DataFrame, SparkSession

from spokework.documents.chunks import get_latest_chunks
from spokework.history.replica import Replica
from spokework.loading.stages import read_staged_files
from spokework.operators.inference import Model, fingerprint_model
from spokework.plans.workspace import checkpoint, new_scratch_path
from spokework.reviews.enrichment import ReviewEnricher
from spokework.schemas import TRIPS_SCHEMA
from spokework.search.answers import CONTEXT_ATTRIBUTES
from spokework.search.vectors import VectorCorpus
from spokework.sources.datasets import read_table
from spokework.sources.snapshots import SnapshotStore
from spokework.streaming import followers, ingest, summaries
from spokework.streaming.replay import FileReplaySource, RowReplaySource, replay
from spokework.weather.observations import read_observations, parse_observations
from spokework.weather.riding import count_conditions_by_hour

_START_COORDINATE_COLUMNS = ("start_station_latitude", "start_station_longitude")
_END_COORDINATE_COLUMNS = ("end_station_latitude", "end_station_longitude")


def ingest_trips_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the staged trip files as they arrive in a directory."""
    file_source = FileReplaySource(read_staged_files(spark, data_dir, "trips"))
    output_dir = new_scratch_path(spark, "ingested_trips")
    replay(
        lambda: ingest.ingest_trips(spark, file_source.inbox, output_dir, None),
        file_source,
    )
    return SnapshotStore(spark, output_dir).read_all()


def ingest_weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and parse the staged weather files for all stations as they arrive in a directory."""
    file_source = FileReplaySource(read_staged_files(spark, data_dir, "weather"))
    output_dir = new_scratch_path(spark, "ingested_weather")
    replay(
        lambda: ingest.ingest_weather(spark, file_source.inbox, output_dir, None),
        file_source,
    )
    return SnapshotStore(spark, output_dir).read_all()


def stream_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain trip counts per weather condition, including arbitrarily late trips."""
    trip_source = _build_replay_source(spark, data_dir, "trips", "starttime")
    weather_df = checkpoint(
        count_conditions_by_hour(read_observations(spark, data_dir))
    )
    output_dir = new_scratch_path(spark, "weather_summary")
    replay(
        lambda: summaries.maintain_weather_summary(
            trip_source.stream(), weather_df, output_dir, None
        ),
        trip_source,
    )
    return SnapshotStore(spark, output_dir).read()


def stream_summary_both_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain trip counts per weather condition with both trips and weather as streams."""
    trip_source = _build_replay_source(spark, data_dir, "trips", "starttime")
    weather_source = _build_replay_source(spark, data_dir, "weather_json", "v")
    streams = trip_source.stream(), parse_observations(weather_source.stream())
    output_dir = new_scratch_path(spark, "weather_summary")
    replay(
        lambda: summaries.maintain_joint_summary(*streams, output_dir, None),
        trip_source,
        weather_source,
    )
    return SnapshotStore(spark, output_dir).read()


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly trip statistics, updating past hours when late trips arrive."""
    trip_source = _build_replay_source(
        spark,
        data_dir,
        "trips",
        "starttime",
        "tripduration",
        *_START_COORDINATE_COLUMNS,
        *_END_COORDINATE_COLUMNS
    )
    output_dir = new_scratch_path(spark, "hourly_stats")
    replay(
        lambda: summaries.maintain_hourly_stats(trip_source.stream(), output_dir, None),
        trip_source,
    )
    return SnapshotStore(spark, output_dir).read()


def stream_station_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ride count and centroid of each start station."""
    trip_source = _build_replay_source(
        spark, data_dir, "trips", "start_station_name", *_START_COORDINATE_COLUMNS
    )
    output_dir = new_scratch_path(spark, "station_centroids")
    replay(
        lambda: summaries.maintain_station_centroids(
            trip_source.stream(), output_dir, None
        ),
        trip_source,
    )
    return SnapshotStore(spark, output_dir).read()


def approx_busy_stations(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the heavy-hitter start stations in a trip stream using bounded memory."""
    trip_source = _build_replay_source(spark, data_dir, "trips", "start_station_name")
    output_dir = new_scratch_path(spark, "busy_stations")
    replay(
        lambda: summaries.count_busy_stations(trip_source.stream(), output_dir, None),
        trip_source,
    )
    return summaries.busy_stations(spark, output_dir, min_share)


def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a replica of the trips table from CDC events that may be duplicated or out of order."""
    change_source = _build_replay_source(
        spark, data_dir, "trip_changes", "trip_id", "version", "op", *TRIPS_SCHEMA
    )
    output_dir = new_scratch_path(spark, "trips_replica")
    replay(
        lambda: followers.start_cdc_merge(
            change_source.stream(), output_dir, ["trip_id"], None
        ),
        change_source,
    )
    return Replica(spark, output_dir, ["trip_id"]).read()


def stream_enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate, classify and score reviews as they arrive."""
    enricher = ReviewEnricher(
        *(read_table(spark, data_dir, t) for t in ("review_terms", "translations"))
    )
    review_source = _build_replay_source(
        spark, data_dir, "reviews", "review_id", "review_date", "review_text"
    )
    output_dir = new_scratch_path(spark, "enriched_reviews")
    replay(
        lambda: followers.start_review_enrichment(
            review_source.stream(), enricher, output_dir, None
        ),
        review_source,
    )
    return SnapshotStore(spark, output_dir).read_all()


def stream_answer_questions(
    spark: SparkSession, data_dir: str, model: Model = fingerprint_model()
) -> DataFrame:
    """Answer support questions as they arrive, using a chunk corpus that is built once."""
    chunks_df = get_latest_chunks(read_table(spark, data_dir, "terms_chunks"))
    corpus = VectorCorpus(chunks_df, CONTEXT_ATTRIBUTES)
    question_source = _build_replay_source(spark, data_dir, "questions", "*")
    output_dir = new_scratch_path(spark, "answer_log")
    replay(
        lambda: followers.start_question_answering(
            question_source.stream(), corpus, model, output_dir, None
        ),
        question_source,
    )
    answers_df = SnapshotStore(spark, output_dir).read_all()
    return answers_df.select("question_id", "asked_at", "status", "hits", "answer")


def _build_replay_source(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> RowReplaySource:
    return RowReplaySource(read_table(spark, data_dir, table).select(*columns))

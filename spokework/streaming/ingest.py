"""Ingest files exactly once as they arrive in a watched directory.

Use ``SnapshotStore(spark, folder).read_all()`` to read the loaded rows and ``read_all("rejected")``
to read the rejected input. A backlog is processed in micro-batches of at most ``batch_bytes``; a
larger file gets its own batch. Files whose names make them unreadable are recorded as rejected with
the next batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokework.functions.variants import allow_duplicate_json_keys
from spokework.loading.trips import TRIP_FORMAT, accepted_and_rejected
from spokework.sources import files
from spokework.sources.delimited import CsvFormat
from spokework.sources.json_files import split_json_files
from spokework.sources.loads import is_rejected, sorted_out
from spokework.sources.snapshots import SnapshotStore
from spokework.streaming.runner import ONE_MINUTE, start_publishing
from spokework.weather.observations import parse_observations

BATCH_BYTES = 16 * 1024**3


def ingest_trips(
    spark: SparkSession,
    inbox: str,
    folder: str,
    freshness: timedelta | None = ONE_MINUTE,
    pattern: str | None = None,
    csv_format: CsvFormat = TRIP_FORMAT,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Append records from the trip files in ``inbox`` to the table in ``folder``."""
    store = SnapshotStore(spark, folder)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with accepted_and_rejected(batch_df, csv_format) as (accepted_df, rejected_df):
            store.write(
                accepted_df,
                batch_id,
                rejected=_union_hidden_files(rejected_df, inbox, pattern, store),
            )

    lines_df = files.read_lines(spark, inbox, pattern, batch_bytes=batch_bytes)
    return start_publishing(lines_df, store, publish_batch, freshness)


def ingest_weather(
    spark: SparkSession,
    inbox: str,
    folder: str,
    freshness: timedelta | None = ONE_MINUTE,
    pattern: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Append parsed observations for all stations in ``inbox`` to the table in ``folder``."""
    store = SnapshotStore(spark, folder)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with allow_duplicate_json_keys(batch_df.sparkSession), sorted_out(
            split_json_files(batch_df)
        ) as values_df:
            rejected_df = values_df.where(is_rejected()).select("file_path", "reason")
            observations_df = parse_observations(
                values_df.select("file_path", "v"), station=None
            )
            quarantined_df = _union_hidden_files(rejected_df, inbox, pattern, store)
            store.write(observations_df, batch_id, rejected=quarantined_df)

    files_df = files.read_text_files(spark, inbox, pattern, batch_bytes=batch_bytes)
    return start_publishing(files_df, store, publish_batch, freshness)


def _union_hidden_files(
    rejected_df: DataFrame, inbox: str, pattern: str | None, store: SnapshotStore
) -> DataFrame:
    hidden_df = files.list_hidden_files(store.spark, inbox, pattern)
    if hidden_df is None:
        return rejected_df
    if store.exists():
        hidden_df = hidden_df.join(
            store.read_all("rejected").hint("merge"), "file_path", "left_anti"
        )
    return rejected_df.unionByName(hidden_df, allowMissingColumns=True)

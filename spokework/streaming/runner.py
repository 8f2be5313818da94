"""Start streaming queries that maintain a snapshot table in a folder.

Spark checkpoints to ``<folder>/progress``. After a failure it may replay the last micro-batch.
Snapshots are published under their batch ID, so an already published batch is detected and skipped.

``trigger_interval`` is how often a query polls for new input. With ``None`` it processes all
available input and stops, which suits scheduled runs and backfills.
"""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokework.plans.reuse import cached
from spokework.plans.sizing import get_core_count
from spokework.sources.snapshots import SnapshotStore

ONE_MINUTE = timedelta(minutes=1)

# Aggregation state has one row per hour or station, regardless of trip volume. With a cluster's
# usual thousands of shuffle partitions, each one would write a state file for every micro-batch.
STATE_PARTITIONS = 4

_STREAM_START_LOCK = threading.Lock()


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    batch_handler: Callable[[DataFrame, int], object],
    trigger_interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its ID, at least once."""
    writer = stream.writeStream.foreachBatch(batch_handler).outputMode(output_mode)
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval.total_seconds():.3f} seconds"
        )
    # Cap file listing parallelism; by default Spark runs one task per new file in a batch.
    spark = stream.sparkSession
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_core_count(
            spark
        )
    }
    if output_mode != "append":
        settings["spark.sql.shuffle.partitions"] = STATE_PARTITIONS
    with _override_stream_conf(spark, settings):
        return writer.option("checkpointLocation", f"{folder}/progress").start()


def start_publishing(
    stream: DataFrame,
    store: SnapshotStore,
    publish_batch: Callable[[DataFrame, int], object],
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Start a query that calls ``publish_batch`` for each micro-batch not yet in ``store``."""

    def publish_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.latest_number():
            publish_batch(batch_df, batch_id)

    return start_foreach_batch(stream, store.folder, publish_if_new, trigger_interval)


def start_publishing_aggregates(
    aggregated_stream: DataFrame,
    store: SnapshotStore,
    transform: Callable[[DataFrame], DataFrame],
    trigger_interval: timedelta | None,
    output_mode: str = "complete",
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch of a streaming aggregation and publish the result."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state as the batch is read, so even a skipped batch must be fully consumed.
        with cached(batch_df):
            batch_df.count()
            if batch_id > store.latest_number():
                store.write(transform(batch_df), batch_id)

    return start_foreach_batch(
        aggregated_stream, store.folder, publish_batch, trigger_interval, output_mode
    )


@contextmanager
def _override_stream_conf(
    spark: SparkSession, settings: Mapping[str, int]
) -> Iterator[None]:
    """Temporarily override the session config. A query copies it on start, so restoring is safe."""
    with _STREAM_START_LOCK:
        original_settings = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.set(key, value)

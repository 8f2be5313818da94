"""Streaming trip summaries. Read any of them with ``SnapshotStore(spark, folder).read()``.

Trips can arrive months late and must still be counted, so there are no watermarks. State stays
small because it holds only aggregates per hour or station, never individual trips.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokework.operators.changes import sum_signed_counts
from spokework.operators.ranking import prune_counters
from spokework.plans.workspace import checkpoint
from spokework.sources.snapshots import SnapshotStore
from spokework.streaming.runner import (
    ONE_MINUTE,
    start_publishing,
    start_publishing_aggregates,
)
from spokework.trips import stats
from spokework.weather import riding
from spokework.weather.summary import compute_hourly_totals, count_pairs_from_totals

# Size of the heavy-hitters sketch. A station is undercounted by at most total trips / this value.
STATION_COUNTERS = 2_000


def maintain_weather_summary(
    trips: DataFrame,
    hourly_conditions: DataFrame,
    folder: str,
    trigger_interval: timedelta | None = ONE_MINUTE,
) -> StreamingQuery:
    """Maintain trip counts per condition against a static ``riding.count_conditions_by_hour`` table."""
    return start_publishing_aggregates(
        riding.count_trips_by_hour(trips),
        SnapshotStore(trips.sparkSession, folder),
        lambda hourly_trips: riding.count_trip_observation_pairs(
            hourly_trips, hourly_conditions
        ),
        trigger_interval,
    )


def maintain_joint_summary(
    trips: DataFrame,
    observations: DataFrame,
    folder: str,
    trigger_interval: timedelta | None = ONE_MINUTE,
) -> StreamingQuery:
    """Maintain trip counts and ``hours`` per condition from two streams that arrive in any order.

    A stream-stream join would have to keep every trip in state indefinitely. Instead, both streams
    feed one hourly aggregation, and the summary is derived from its totals.
    """
    return start_publishing_aggregates(
        compute_hourly_totals(trips, observations),
        SnapshotStore(trips.sparkSession, folder),
        lambda totals: count_pairs_from_totals(
            totals, totals, F.count("*").alias("hours")
        ),
        trigger_interval,
    )


def maintain_hourly_stats(
    trips: DataFrame, folder: str, trigger_interval: timedelta | None = ONE_MINUTE
) -> StreamingQuery:
    """Upsert the statistics for the hours affected by each micro-batch of trips."""
    store = SnapshotStore(trips.sparkSession, folder)

    def upsert(updates: DataFrame) -> DataFrame:
        if not store.exists():
            return updates
        existing = store.read()
        unchanged = existing.join(
            updates, existing.start_hour.eqNullSafe(updates.start_hour), "left_anti"
        )
        return updates.unionByName(unchanged).repartition("start_hour")

    return start_publishing_aggregates(
        stats.hourly_stats(trips), store, upsert, trigger_interval, "update"
    )


def maintain_station_centroids(
    trips: DataFrame, folder: str, trigger_interval: timedelta | None = ONE_MINUTE
) -> StreamingQuery:
    """Maintain the trip count and mean coordinates of each start station."""
    store = SnapshotStore(trips.sparkSession, folder)
    return start_publishing_aggregates(
        stats.station_centroids(trips), store, lambda df: df, trigger_interval
    )


def count_busy_stations(
    trips: DataFrame,
    folder: str,
    trigger_interval: timedelta | None = ONE_MINUTE,
    max_counters: int = STATION_COUNTERS,
) -> StreamingQuery:
    """Estimate rides per start station with a fixed-size sketch, regardless of station cardinality."""
    store = SnapshotStore(trips.sparkSession, folder)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_station = batch_df.groupBy(F.col("start_station_name").alias("station"))
        counts = checkpoint(by_station.agg(F.count("*").alias("rides")))
        total = counts.select("rides")
        if store.exists():
            total = total.unionByName(store.read("total").select("rides"))
            counts = sum_signed_counts("rides", counts, store.read())
        total = total.agg(
            F.sum("rides").alias("rides"), F.lit(max_counters).alias("counters")
        )
        store.write(
            prune_counters(counts, "rides", max_counters), batch_id, total=total
        )

    return start_publishing(
        trips.select("start_station_name"), store, publish_batch, trigger_interval
    )


def busy_stations(
    spark: SparkSession, folder: str, min_share: float = 0.005
) -> DataFrame:
    """Return tracked stations with at least ``min_share`` of all trips.

    The threshold is lowered by the sketch's error bound, so false positives are possible.
    """
    store = SnapshotStore(spark, folder)
    total_rides, max_counters = store.read("total").first()
    total_col = F.lit(total_rides or 0).cast("bigint")
    return (
        store.read()
        .where(F.col("rides") >= (min_share - 1 / max_counters) * total_col)
        .select(
            "station",
            F.col("rides").alias("estimated_rides"),
            total_col.alias("total_trips"),
        )
    )

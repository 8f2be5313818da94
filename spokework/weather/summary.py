"""Incrementally maintained summary table of trip counts per weather condition.

For counts over a join, the delta is ``ΔT ⋈ W_old + T_new ⋈ ΔW`` (Gupta, Mumick and Subrahmanian,
"Maintaining Views Incrementally", 1993). Hourly totals for both sources are stored alongside the
summary, so a refresh reads only the changed rows and that small table.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from spokework.functions.times import timestamp_ntz_literal
from spokework.operators import changes as feeds
from spokework.operators.lookup import LookupTable
from spokework.plans.sizing import rebalance_small_input
from spokework.sources.snapshots import (
    SnapshotStore,
    write_and_read,
    write_snapshot_metadata,
)
from spokework.trips.stats import start_hour
from spokework.weather.observations import parse_observations
from spokework.weather.riding import (
    count_conditions_by_hour,
    count_trip_observation_pairs,
    select_valid_conditions,
)

_TOTALS_SCHEMA = (
    "start_hour timestamp_ntz, conditions string, total bigint, stamp timestamp_ntz"
)
_TRIP_STATE_SCHEMA = "trip_id bigint, version bigint, hour timestamp_ntz"


def compute_hourly_totals(
    trips: DataFrame | None, observations: DataFrame | None
) -> DataFrame:
    """Return the ``total`` per ``start_hour`` and ``conditions``; trips have null ``conditions``.

    This is a single aggregation, so it also works on two streams. If an input has a signed
    ``weight`` column, each row contributes its weight to the total.
    """
    events = _to_weighted_events(trips, observations).drop("stamp")
    return feeds.sum_signed_counts("total", events.withColumnRenamed("weight", "total"))


def count_pairs_from_totals(
    trip_totals: DataFrame, weather_totals: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Apply ``count_trip_observation_pairs`` to trips and weather from two hourly totals tables."""
    trips = trip_totals.where("conditions IS NULL").selectExpr(
        "start_hour", "total AS num_trips"
    )
    weather = weather_totals.where("conditions IS NOT NULL").withColumnRenamed(
        "total", "observations"
    )
    return count_trip_observation_pairs(trips, weather, *extra_cols)


class WeatherSummary:
    """Trip counts per weather condition, stored as snapshots in a directory.

    Either ``build`` and ``refresh`` it from weighted rows, or call ``catch_up`` with a change feed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._snapshots = SnapshotStore(spark, folder)

    def exists(self) -> bool:
        """Return whether a summary has been stored in the directory."""
        return self._snapshots.exists()

    def read(self) -> DataFrame:
        """Return the current ``conditions`` and ``num_trips``, unaffected by later refreshes."""
        return self._snapshots.read("summary", "conditions string, num_trips bigint")

    def build(self, trips: DataFrame, observations: DataFrame) -> None:
        """Compute the summary from scratch. The first build is snapshot 0."""
        with self._snapshots.publishing() as path:
            self._write(path, _to_weighted_events(trips, observations), afresh=True)

    def refresh(
        self,
        batch_id: int,
        trips: DataFrame | None = None,
        observations: DataFrame | None = None,
    ) -> None:
        """Apply new rows from either source; a negative ``weight`` marks a deleted row.

        ``batch_id`` identifies the refresh and must increase. Batches that were already applied are
        skipped, so refreshes are idempotent. Conditions whose count falls to zero are removed.
        """
        if batch_id > self._snapshots.latest_number():
            with self._snapshots.publishing(batch_id) as path:
                self._write(
                    path, _to_weighted_events(trips, observations), afresh=False
                )

    def catch_up(
        self, changes: DataFrame, raw_weather: DataFrame, until: date | None = None
    ) -> None:
        """Apply trip changes and raw weather after the stored watermarks and before ``until``.

        Each source is scanned once, for its new rows only. The version and hour of every trip are
        stored with the summary, so the change feed's history is never reread.
        """
        afresh = not self.exists()
        watermarks = {} if afresh else self._snapshots.notes()

        def filter_new_rows(df: DataFrame, source: str) -> DataFrame:
            if watermarks.get(source):
                df = df.where(
                    F.col("stamp") > F.lit(watermarks[source]).cast("timestamp_ntz")
                )
            return (
                df
                if until is None
                else df.where(F.col("stamp") < timestamp_ntz_literal(until))
            )

        new_changes = filter_new_rows(
            changes.withColumnRenamed("changed_at", "stamp"), "trips"
        )
        new_weather = filter_new_rows(
            raw_weather.withColumnRenamed("loaded_at", "stamp"), "weather"
        )
        stored_states = (
            None if afresh else self._snapshots.read_all("trips", _TRIP_STATE_SCHEMA)
        )
        with self._snapshots.publishing() as path:
            hour_changes = write_and_read(
                _get_trip_hour_changes(new_changes, stored_states), f"{path}/trips"
            )
            unpivot_expr = "stack(2, old_hour, -1, hour, 1) AS (starttime, weight)"
            trip_deltas = hour_changes.selectExpr(unpivot_expr, "stamp").dropna()
            self._write(
                path,
                _to_weighted_events(
                    trip_deltas, parse_observations(rebalance_small_input(new_weather))
                ),
                afresh,
            )

    def _write(self, path: str, events: DataFrame, afresh: bool) -> None:
        """Apply the weighted ``events`` and write the updated hourly totals and summary."""
        rows = events.selectExpr("*", "weight AS change")
        old_summaries = []
        if not afresh:
            old_totals = self._snapshots.read(
                "totals", _TOTALS_SCHEMA
            ).withColumnRenamed("total", "weight")
            rows = rows.unionByName(old_totals.selectExpr("*", "0 AS change"))
            old_summaries = [self.read()]
        agg_exprs = (
            "sum(weight) AS total",
            "sum(change) AS change",
            "max(stamp) AS stamp",
        )
        totals = rows.groupBy("start_hour", "conditions").agg(*map(F.expr, agg_exprs))
        watermarks = Observation()
        totals = totals.where("total <> 0 OR change <> 0").observe(
            watermarks,
            F.expr("string(max(nvl2(conditions, NULL, stamp))) AS trips"),
            F.expr("string(max(nvl2(conditions, stamp, NULL))) AS weather"),
        )
        totals = write_and_read(totals, f"{path}/totals")
        write_snapshot_metadata(events.sparkSession, path, watermarks.get)

        def sum_trips_by_hour(col_name: str) -> Column:
            trip_value = F.when(F.col("conditions").isNull(), F.col(col_name))
            return F.sum(trip_value).over(Window.partitionBy("start_hour"))

        change = F.col("change")
        old_weather = F.col("total") - F.col("change")
        delta = (
            sum_trips_by_hour("change") * old_weather
            + sum_trips_by_hour("total") * change
        )
        summary_deltas = totals.select("conditions", delta.alias("num_trips")).dropna()
        feeds.sum_signed_counts(
            "num_trips", summary_deltas, *old_summaries
        ).write.parquet(f"{path}/summary")


def compare_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``old_trips``, ``delta`` and ``num_trips`` for each condition in either summary."""
    before = old.selectExpr("conditions", "num_trips AS before", "0 AS after")
    after = new.selectExpr("conditions", "0 AS before", "num_trips AS after")
    agg_exprs = [
        "sum(before) AS old_trips",
        "sum(after - before) AS delta",
        "sum(after) AS num_trips",
    ]
    return before.union(after).groupBy("conditions").agg(*map(F.expr, agg_exprs))


def summarize_by_version(
    changes: DataFrame, observations: DataFrame, key_cols: Sequence[str] = ("trip_id",)
) -> DataFrame:
    """Return the summary as of each version of a trip change feed.

    The trips table is not reconstructed per version. Each change subtracts a trip from its old hour
    and adds it to its new one, and the summaries are running totals of those deltas.
    """
    trip_deltas = feeds.compute_row_deltas(
        changes.select(*key_cols, "version", "op", start_hour()), key_cols
    )
    summary_deltas = (
        trip_deltas.groupBy("version", "start_hour")
        .agg(F.sum("weight").alias("trips"))
        .join(count_conditions_by_hour(observations), "start_hour")
        .groupBy("version", "conditions")
        .agg(F.sum(F.col("trips") * F.col("observations")).alias("gain"))
    )
    version_window = Window.orderBy("version")
    full_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    step_cols = {
        "step": F.row_number().over(version_window),
        "steps": F.count("*").over(full_window),
    }
    numbered_versions = changes.select("version").distinct().withColumns(step_cols)
    # Forward-fill each total until the next version that changes it.
    condition_window = Window.partitionBy("conditions").orderBy("step")
    spans = summary_deltas.join(numbered_versions, "version").select(
        "conditions",
        F.sum("gain").over(condition_window).alias("num_trips"),
        F.sequence(
            "step", F.coalesce(F.lead("step").over(condition_window) - 1, "steps")
        ).alias("span"),
    )
    return (
        spans.where(F.col("num_trips") > 0)
        .withColumn("step", F.explode("span"))
        .join(numbered_versions, "step")
        .select("version", "conditions", "num_trips")
    )


def _to_weighted_events(
    trips: DataFrame | None, observations: DataFrame | None
) -> DataFrame:
    """Union both sources into events with grouping keys, a ``weight`` and an arrival ``stamp``."""

    def get_metadata_cols(df: DataFrame) -> list[Column]:
        defaults = {"weight": "1", "stamp": "NULL::timestamp_ntz"}
        return [
            F.expr(name if name in df.columns else f"{sql} AS {name}")
            for name, sql in defaults.items()
        ]

    events = []
    if trips is not None:
        null_conditions = F.expr("NULL::string AS conditions")
        events.append(
            trips.select(start_hour(), null_conditions, *get_metadata_cols(trips))
        )
    if observations is not None:
        events.append(
            select_valid_conditions(observations, *get_metadata_cols(observations))
        )
    return reduce(DataFrame.unionByName, events)


def _get_trip_hour_changes(
    changes: DataFrame, stored_states: DataFrame | None
) -> DataFrame:
    """Return ``version``, ``hour`` and ``old_hour`` for trips with a newer version in ``changes``.

    The hour is null for a trip that is deleted, not previously seen or missing a start time.
    """
    hour = F.when(feeds.is_live(), start_hour()).alias("hour")
    states = changes.select(
        "trip_id", "version", hour, "stamp", F.expr("NULL::bigint AS old_version")
    )
    if stored_states is not None:
        changed_trips = LookupTable(states, ["trip_id"])
        old_states = changed_trips.attach(stored_states, "left_semi", unique=True)
        old_states = old_states.withColumn("old_version", F.col("version"))
        states = changed_trips.table.unionByName(old_states, allowMissingColumns=True)
    return (
        states.groupBy("trip_id")
        .agg(
            F.max_by("hour", "old_version").alias("old_hour"),
            F.max_by("hour", "version").alias("hour"),
            F.max("old_version").alias("old_version"),
            F.max("version").alias("version"),
            F.max("stamp").alias("stamp"),
        )
        .where("old_version IS NULL OR version > old_version")
        .drop("old_version")
    )

"""Ridership statistics by weather condition.

A trip joins to every observation in its start hour, so an hour with three observations counts its
trips three times. The count and rate reports avoid this join fan-out by pre-aggregating both sides
per hour and multiplying the totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.functions.times import hour_start
from spokework.operators.lookup import LookupTable
from spokework.operators.ranking import weighted_percentiles
from spokework.trips import stats


def observation_hour() -> Column:
    """Return the observation time truncated to the hour, as the ``start_hour`` join key."""
    return hour_start(F.col("observation_time")).alias("start_hour")


def count_trips_by_hour(trips: DataFrame) -> DataFrame:
    """Return ``num_trips`` per ``start_hour``."""
    return stats.aggregate_by_start_hour(trips, F.count("*").alias("num_trips"))


def select_valid_conditions(observations: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select non-null ``start_hour`` and ``conditions`` from observations, plus any ``extra_cols``."""
    valid_df = observations.dropna(subset=["observation_time", "weather_conditions"])
    return valid_df.select(
        observation_hour(), F.col("weather_conditions").alias("conditions"), *extra_cols
    )


def count_conditions_by_hour(observations: DataFrame) -> DataFrame:
    """Return the number of ``observations`` per ``start_hour`` and ``conditions``."""
    grouped = select_valid_conditions(observations).groupBy("start_hour", "conditions")
    return grouped.agg(F.count("*").alias("observations"))


def count_trip_observation_pairs(
    hourly_trips: DataFrame, hourly_conditions: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Count trip-observation pairs per ``conditions`` as ``num_trips``, plus ``extra_aggs`` over hours."""
    pair_count = F.sum(F.col("num_trips") * F.col("observations")).alias("num_trips")
    joined_df = hourly_trips.join(hourly_conditions, "start_hour")
    return joined_df.groupBy("conditions").agg(pair_count, *extra_aggs)


def count_trips_by_conditions(trips: DataFrame, observations: DataFrame) -> DataFrame:
    """Return ``num_trips`` per weather ``conditions``."""
    return count_trip_observation_pairs(
        count_trips_by_hour(trips), count_conditions_by_hour(observations)
    )


def join_weather(
    trips: DataFrame, observations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each trip to every observation in its start hour, keeping unmatched trips by default."""
    valid_observations = observations.where(F.col("observation_time").isNotNull())
    weather_lookup = LookupTable(
        valid_observations.select(observation_hour(), "*"), ["start_hour"]
    )
    return weather_lookup.attach(trips.select("*", stats.start_hour()), how).drop(
        "start_hour"
    )


def compute_ride_rates(trips: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute trips per observation for each condition, so rare and common weather are comparable."""
    measures = {
        "seconds": F.col("tripduration").cast("double"),
        "km": stats.distance_km(),
    }
    hourly_totals = stats.aggregate_by_start_hour(
        trips.withColumns(measures),
        F.count("*").alias("trips"),
        *(F.sum(name).alias(f"sum_{name}") for name in measures),
        *(F.count(name).alias(f"count_{name}") for name in measures),
    )

    def weighted_sum(col_name: str) -> Column:
        return F.sum(F.col(col_name) * F.col("observations"))

    def weighted_mean(name: str) -> Column:
        return F.try_divide(weighted_sum(f"sum_{name}"), weighted_sum(f"count_{name}"))

    pair_count = F.coalesce(weighted_sum("trips"), F.lit(0))
    return (
        count_conditions_by_hour(observations)
        .join(hourly_totals, "start_hour", "left")
        .groupBy("conditions")
        .agg(
            F.sum("observations").alias("observations"),
            pair_count.alias("num_trips"),
            (pair_count / F.sum("observations")).alias("trips_per_observation"),
            (weighted_mean("seconds") / 60).alias("avg_duration_mins"),
            weighted_mean("km").alias("avg_distance_km"),
        )
    )


def compute_duration_percentiles(
    trips: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute the median, 90th and 99th percentile of trip duration in seconds, per condition."""
    durations = trips.select(stats.start_hour(), "tripduration").dropna(
        subset="tripduration"
    )
    weighted_df = LookupTable(
        count_conditions_by_hour(observations), ["start_hour"]
    ).attach(durations, "inner")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return weighted_percentiles(
        weighted_df, "conditions", "tripduration", F.col("observations"), quantiles
    ).withColumnRenamed("total_weight", "num_trips")

"""Trip statistics by hour, month and start station.

Each is a single group-by with partial aggregation before the shuffle, so a busy hour or station
does not cause data skew. The aggregations also work on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.functions.geo import haversine_km
from spokework.functions.times import hour_start, month_start
from spokework.operators.ranking import rank_report, top_k


def start_hour() -> Column:
    """Return a trip's start time truncated to the hour."""
    return hour_start(F.col("starttime")).alias("start_hour")


def distance_km() -> Column:
    """Return the great-circle distance from a trip's start station to its end station."""
    return haversine_km(
        F.col("start_station_latitude"),
        F.col("start_station_longitude"),
        F.col("end_station_latitude"),
        F.col("end_station_longitude"),
    )


def with_distances(trips: DataFrame) -> DataFrame:
    """Add ``start_hour``, ``duration_mins`` and ``distance_km`` to every trip."""
    duration_mins = F.col("tripduration") / 60
    return trips.select(
        "*",
        start_hour(),
        duration_mins.alias("duration_mins"),
        distance_km().alias("distance_km"),
    )


def aggregate_by_start_hour(trips: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per ``start_hour``. Trips without a start time form the null group."""
    # Day and hour are cheaper to derive and hash than a timestamp. The timestamp is built once per
    # group, from an aggregate, so a join's null check on it is not pushed down to every trip.
    day = F.col("starttime").cast("date").alias("day")
    hour = F.hour("starttime").alias("hour")
    start_hour_col = hour_start(F.min("starttime")).alias("start_hour")
    return trips.groupBy(day, hour).agg(start_hour_col, *aggregates).drop("day", "hour")


def hourly_summary(trips: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return trip count, mean recorded duration and any ``extra_aggs`` per start hour."""
    avg_duration_mins = F.avg("tripduration") / 60
    return aggregate_by_start_hour(
        trips,
        F.count("*").alias("num_trips"),
        avg_duration_mins.alias("avg_duration_mins"),
        *extra_aggs
    )


def hourly_stats(trips: DataFrame) -> DataFrame:
    """Return the hourly summary plus the mean distance of trips that have all four coordinates."""
    return hourly_summary(trips, F.avg(distance_km()).alias("avg_distance_km"))


def monthly_counts(trips: DataFrame) -> DataFrame:
    """Return the trip count per calendar month, ranked busiest first."""
    month = month_start(F.col("starttime")).alias("start_month")
    counts = trips.groupBy(month).agg(F.count("*").alias("num_trips"))
    return rank_report(counts, F.desc("num_trips"), F.asc_nulls_last("start_month"))


def station_centroids(trips: DataFrame) -> DataFrame:
    """Return trip count and coordinates per start station name, averaged because stations move."""
    return trips.groupBy("start_station_name").agg(
        F.count("*").alias("num_trips"),
        F.avg("start_station_latitude").alias("lat"),
        F.avg("start_station_longitude").alias("lon"),
    )


def busiest_stations(trips: DataFrame, k: int = 20) -> DataFrame:
    """Return ``rank``, ``station`` and ``rides`` for the top ``k`` start stations by ride count."""
    return _top_station_centroids(trips, k).select(
        "rank",
        F.col("start_station_name").alias("station"),
        F.col("num_trips").alias("rides"),
    )


def busiest_stations_with_coordinates(trips: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` start stations by ride count, dropping any with null coordinates."""
    stations = _top_station_centroids(trips, k).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    return stations.select("rank", "start_station_name", "num_trips", "lat", "lon")


def duration_totals(trips: DataFrame) -> DataFrame:
    """Return trip count, total duration and number of zero-duration trips per start station."""
    return trips.groupBy("start_station_name").agg(
        F.count("*").alias("num_trips"),
        F.coalesce(F.sum("tripduration"), F.lit(0)).alias("duration_sum"),
        F.count_if(F.col("tripduration") == 0).alias("zero_durations"),
    )


def _top_station_centroids(trips: DataFrame, k: int) -> DataFrame:
    order_by = [F.desc("num_trips"), F.asc_nulls_last("start_station_name")]
    return top_k(station_centroids(trips), k, *order_by)

"""Trip reports over the input tables in ``data_dir``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.plans.workspace import new_scratch_path, generate_unique_name
from spokework.sources.datasets import read_table
from spokework.sources.tables import run_sql
from spokework.trips import monthly_layout, stats

STATION_REPORT_SQL = """
SELECT start_station_name,
       count(*) AS rides,
       concat(chr(39), replace(start_station_name, chr(39), repeat(chr(39), 2)), chr(39))
           AS name_literal
FROM IDENTIFIER(:trips)
WHERE contains(start_station_name, :fragment) AND usertype = :usertype AND starttime >= :since
GROUP BY start_station_name
"""


def hourly_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, mean duration and mean great-circle distance per start hour, in time order."""
    hourly = stats.hourly_stats(read_table(spark, data_dir, "trips"))
    return hourly.orderBy(F.asc_nulls_last("start_hour"))


def hourly_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and mean duration per start hour, in time order, for the dashboard's line chart."""
    hourly = stats.hourly_summary(read_table(spark, data_dir, "trips"))
    return hourly.orderBy(F.asc_nulls_last("start_hour"))


def monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count per calendar month, busiest first."""
    return stats.monthly_counts(read_table(spark, data_dir, "trips"))


def rides_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride count per start station, busiest first."""
    stations = stats.station_centroids(read_table(spark, data_dir, "trips"))
    ride_counts = stations.selectExpr(
        "start_station_name AS station", "num_trips AS rides"
    )
    return ride_counts.orderBy(F.desc("rides"), F.asc_nulls_last("station"))


def top_stations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` start stations by ride count."""
    return stats.busiest_stations(read_table(spark, data_dir, "trips"), k)


def station_map(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` start stations with their mean coordinates, dropping any that have none."""
    return stats.busiest_stations_with_coordinates(
        read_table(spark, data_dir, "trips"), k
    )


def station_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean coordinates of each start station."""
    return stats.station_centroids(read_table(spark, data_dir, "trips"))


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip with its start hour, duration in minutes and distance."""
    return stats.with_distances(read_table(spark, data_dir, "trips"))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the trips table, for validating a load."""
    return read_table(spark, data_dir, "trips").agg(F.count("*").alias("num_trips"))


def preview_trips(spark: SparkSession, data_dir: str, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary trips without a full table scan."""
    return read_table(spark, data_dir, "trips").limit(num_rows)


def trips_in_month(
    spark: SparkSession, data_dir: str, month: date = date(2019, 3, 1)
) -> DataFrame:
    """Write all trips partitioned by start month and read one month back."""
    path = new_scratch_path(spark, "trips_by_month")
    monthly_layout.append_by_month(read_table(spark, data_dir, "trips"), path)
    return monthly_layout.read_month(spark, path, month)


def bound_station_query(
    spark: SparkSession,
    data_dir: str,
    fragment: str = "'s",
    usertype: str = "Subscriber",
    since: datetime = datetime(2019, 3, 1),
) -> DataFrame:
    """Count rides per start station whose name contains ``fragment``, using parameterized SQL."""
    view_name = generate_unique_name("trips")
    read_table(spark, data_dir, "trips").createTempView(view_name)
    try:
        params = {
            "trips": view_name,
            "fragment": fragment,
            "usertype": usertype,
            "since": since,
        }
        return run_sql(spark, STATION_REPORT_SQL, params)
    finally:
        spark.catalog.dropTempView(view_name)

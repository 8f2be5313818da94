"""The main job: load staged trip and weather files, and count trips per weather condition."""

from pyspark.sql import SparkSession

from spokework.loading.trips import create_trips_table, load_trips
from spokework.loading.weather import create_weather_table, load_weather
from spokework.sources import tables
from spokework.weather.observations import SERVICE_STATION, create_observations_view
from spokework.weather.riding import count_trips_by_conditions


def summarize_files(
    spark: SparkSession,
    trips_folder: str,
    weather_folder: str,
    trips_database: str,
    weather_database: str,
    station: str = SERVICE_STATION,
) -> str:
    """Reload both folders, create the weather view, replace the summary table and return its name.

    Writes ``trips`` and ``weather_summary`` to the trips database, and ``raw`` and the
    ``observations`` view to the weather database. Each run is a full refresh, so it is idempotent.
    """
    trips_table = f"{trips_database}.trips"
    summary_table = f"{trips_database}.weather_summary"
    raw_table = f"{weather_database}.raw"
    view = f"{weather_database}.observations"
    create_trips_table(spark, trips_table)
    load_trips(spark, trips_folder, trips_table)
    create_weather_table(spark, raw_table)
    load_weather(spark, weather_folder, raw_table)
    create_observations_view(spark, view, raw_table, station)
    tables.replace_table(
        count_trips_by_conditions(spark.table(trips_table), spark.table(view)),
        summary_table,
    )
    return summary_table

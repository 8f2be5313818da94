"""Weather reports over the input tables in ``data_dir``."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.functions.times import in_month, timestamp_ntz_literal
from spokework.operators.ranking import rank_report, with_recency_rank
from spokework.plans.workspace import checkpoint, new_scratch_path
from spokework.sources import tables
from spokework.sources.datasets import read_table, register_table
from spokework.weather import demand, riding, summary
from spokework.weather.observations import create_observations_view, read_observations


def weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view of typed observations over the raw weather table and return its rows."""
    database = tables.create_scratch_database(spark, "weather")
    view_name = f"{database}.observations"
    create_observations_view(
        spark, view_name, register_table(spark, data_dir, "weather_json", database)
    )
    return spark.table(view_name)


def weather_month(
    spark: SparkSession, data_dir: str, month: date = date(2019, 3, 1)
) -> DataFrame:
    """Return one calendar month of observations, newest first."""
    columns = ["observation_time", "weather_conditions", "temp", "rain", "wind_speed"]
    observations = read_observations(spark, data_dir).select(*columns)
    month_df = observations.where(in_month(F.col("observation_time"), month))
    return (
        with_recency_rank(month_df, "observation_time")
        .select("recency", *columns)
        .orderBy("recency")
    )


def trips_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count per weather condition, ranked highest first."""
    trips = read_table(spark, data_dir, "trips")
    counts = riding.count_trips_by_conditions(trips, read_observations(spark, data_dir))
    return rank_report(counts, F.desc("num_trips"), F.asc("conditions"))


def trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each trip to every observation in its start hour."""
    trips = read_table(spark, data_dir, "trips")
    observations = read_observations(spark, data_dir).select(
        "observation_time",
        F.col("weather_conditions").alias("conditions"),
        "temp",
        "rain",
    )
    projected_trips = trips.select(
        "starttime", "bikeid", "start_station_id", "tripduration"
    )
    return riding.join_weather(projected_trips, observations)


def weather_ride_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips per observation, mean duration and mean distance for each weather condition."""
    trips = read_table(spark, data_dir, "trips")
    return riding.compute_ride_rates(trips, read_observations(spark, data_dir))


def duration_percentiles_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and tail trip durations per weather condition, which are robust to outliers."""
    trips = read_table(spark, data_dir, "trips")
    return riding.compute_duration_percentiles(
        trips, read_observations(spark, data_dir)
    )


def refresh_summary_delta(
    spark: SparkSession,
    data_dir: str,
    built_at: date = date(2019, 3, 1),
    folder: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored weather summary from both sources and return the delta.

    If no summary exists in ``folder``, one is first built as of ``built_at``.
    """
    sources = [
        read_table(spark, data_dir, name) for name in ("trip_changes", "weather_json")
    ]
    weather_summary = summary.WeatherSummary(
        spark, folder or new_scratch_path(spark, "weather_summary")
    )
    if not weather_summary.exists():
        weather_summary.catch_up(*sources, until=built_at)
    previous_df = weather_summary.read()
    weather_summary.catch_up(*sources)
    return summary.compare_summaries(previous_df, weather_summary.read())


def summary_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count per weather condition as of each version of the trips table."""
    changes = read_table(spark, data_dir, "trip_changes")
    return summary.summarize_by_version(changes, read_observations(spark, data_dir))


def predict_hourly_demand(
    spark: SparkSession, data_dir: str, train_before: date = date(2019, 3, 1)
) -> DataFrame:
    """Train the demand model on the hours before ``train_before`` and predict the remaining hours."""
    trips = read_table(spark, data_dir, "trips")
    dataset = checkpoint(
        demand.build_hourly_dataset(trips, read_observations(spark, data_dir))
    )
    is_train = F.col("start_hour") < timestamp_ntz_literal(train_before)
    model_path = new_scratch_path(spark, "demand_model")
    demand.fit_demand(dataset.where(is_train)).save(model_path)
    return demand.predict_demand(
        dataset.where(~is_train), PipelineModel.load(model_path)
    )

"""Dashboard jobs over the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from spokework.dashboard.panels import (
    Dashboard,
    answer_hourly_questions,
    build_hourly_panel,
)
from spokework.operators.inference import Model, fingerprint_model
from spokework.plans.workspace import checkpoint, new_scratch_path
from spokework.sources.datasets import read_table
from spokework.weather.observations import read_observations


def dashboard_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the dashboard's hourly, weather and station panels and return their rows."""
    dashboard = Dashboard(spark, folder or new_scratch_path(spark, "dashboard"))
    dashboard.refresh(
        read_table(spark, data_dir, "trips"), read_observations(spark, data_dir)
    )
    return dashboard.items()


def table_question(
    spark: SparkSession,
    data_dir: str,
    question: str = "Which hours are the busiest for bike trips?",
    model: Model = fingerprint_model(),
) -> DataFrame:
    """Ask a model a question about the hourly summary, rendered as size-limited text."""
    hourly = checkpoint(build_hourly_panel(read_table(spark, data_dir, "trips")))
    return answer_hourly_questions(hourly, [question], model)

"""The three materialized dashboard panels, and question answering over the hourly panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.operators.inference import Model
from spokework.operators.table_prompt import ask_about_table, render_table
from spokework.sources.snapshots import SnapshotStore, write_and_read
from spokework.trips import stats
from spokework.weather import riding


def build_hourly_panel(trips: DataFrame) -> DataFrame:
    """Build the hourly summary, with the exact totals used to compute averages for prompts."""
    return stats.hourly_summary(
        trips,
        F.sum("tripduration").alias("total_seconds"),
        F.count("tripduration").alias("timed_trips"),
    )


def answer_hourly_questions(
    hourly: DataFrame, questions: Sequence[str], model: Model
) -> DataFrame:
    """Use a model to answer questions about the output of ``build_hourly_panel``."""
    columns = {
        "HOUR": F.col("start_hour"),
        "NUM_TRIPS": F.col("num_trips"),
        "AVG_DURATION_MINS": _rounded_mean_minutes(),
    }
    return ask_about_table(
        render_table(hourly, columns, F.col("start_hour")), questions, model
    )


class Dashboard:
    """Panels stored in a folder and published together from one consistent snapshot of trips."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._snapshots = SnapshotStore(spark, folder)

    def refresh(self, trips: DataFrame, observations: DataFrame) -> None:
        """Rebuild all panels. The weather panel is derived from the stored hourly panel."""
        with self._snapshots.publishing() as path:
            hourly = write_and_read(build_hourly_panel(trips), f"{path}/hourly")
            weather = riding.count_trip_observation_pairs(
                hourly, riding.count_conditions_by_hour(observations)
            )
            weather.write.parquet(f"{path}/weather")
            stats.busiest_stations_with_coordinates(trips).write.parquet(
                f"{path}/stations"
            )

    def panel(self, name: str) -> DataFrame:
        """Read the stored ``hourly``, ``weather`` or ``stations`` panel."""
        return self._snapshots.read(name)

    def ask(self, questions: Sequence[str], model: Model) -> DataFrame:
        """Answer questions from the stored hourly panel without rescanning the trips."""
        return answer_hourly_questions(self.panel("hourly"), questions, model)

    def items(self) -> DataFrame:
        """Union all panels into a single DataFrame with one row per ``panel`` and ``item``."""

        def select_panel(name: str, item_col: str, *metric_cols: str) -> DataFrame:
            key_cols = F.lit(name).alias("panel"), F.col(item_col).cast("string").alias(
                "item"
            )
            return self.panel(name).select(*key_cols, "num_trips", *metric_cols)

        return (
            select_panel("hourly", "start_hour", "avg_duration_mins")
            .unionByName(
                select_panel("weather", "conditions"), allowMissingColumns=True
            )
            .unionByName(
                select_panel("stations", "start_station_name", "lat", "lon"), True
            )
        )


def _rounded_mean_minutes() -> Column:
    # Use integer arithmetic: floating-point division can round an exact half in either direction.
    seconds = "abs(total_seconds::decimal(20))"
    trip_count = "timed_trips::decimal(20)"
    scaled_mean = (
        f"({seconds} * 1000000 + 30 * {trip_count}) DIV nullif(60 * {trip_count}, 0)"
    )
    return F.expr(f"({scaled_mean}) * int(sign(total_seconds)) * 0.000001BD")

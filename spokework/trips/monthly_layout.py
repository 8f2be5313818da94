"""Store trips partitioned by start month, so single-month reads benefit from partition pruning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.functions.times import month_start
from spokework.schemas import TRIPS_SCHEMA, to_ddl


def append_by_month(trips: DataFrame, path: str) -> None:
    """Append trips, including late arrivals, to the partition for their start month.

    Trips without a start time go to the null partition. Input is roughly in time order, so each
    task sees few months and writes them directly. Repartitioning by month would shuffle every row
    and leave each month to a single task.
    """
    trips_with_month = trips.withColumn("start_month", month_start(F.col("starttime")))
    trips_with_month.write.mode("append").partitionBy("start_month").parquet(path)


def read_month(spark: SparkSession, path: str, month: date) -> DataFrame:
    """Read the trips that started in the calendar month of ``month``, scanning only that partition."""
    trips = spark.read.schema(to_ddl({**TRIPS_SCHEMA, "start_month": "date"})).parquet(
        path
    )
    return trips.where(F.col("start_month") == date(month.year, month.month, 1)).select(
        *TRIPS_SCHEMA
    )

"""Queries that load the staged files in ``data_dir``. Each load uses its own scratch database."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.functions import variants
from spokework.loading import headed_csv, trips
from spokework.loading.stages import read_staged_files, unpack_stage
from spokework.loading.weather import load_weather
from spokework.loading.weather_summary import summarize_files
from spokework.plans.workspace import checkpoint, new_scratch_path
from spokework.sources import files, tables
from spokework.sources.datasets import read_table
from spokework.sources.loads import quarantine_table_name


def list_stage_files(
    spark: SparkSession, data_dir: str, pattern: str = trips.CSV_PATH_PATTERN
) -> DataFrame:
    """List all staged files with size and modification time, flagging matches of ``pattern``."""
    folder = new_scratch_path(spark, "stages")
    # Use one subfolder per stage, URL-encoded so that any stage name is safe in a path.
    path = F.concat(
        F.lit("stage-"), F.url_encode("stage_name"), F.lit("/"), "file_path"
    )
    staged_df = read_table(spark, data_dir, "stage_files").withColumn("file_path", path)
    files.write_files(staged_df, folder, compress=False)
    stage, file_path = (
        F.regexp_extract("file_path", "(?s)stage-(.*?)/(.*)", i) for i in (1, 2)
    )
    return files.list_files(spark, folder).select(
        file_path.alias("file_path"),
        F.url_decode(stage).alias("stage_name"),
        "size_bytes",
        "modified_at",
        files.path_matches(file_path, pattern).alias("matches_pattern"),
    )


def validate_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records a load would accept, pad, truncate and reject in each staged trip file."""
    return trips.validate_files(read_staged_files(spark, data_dir, "trips"))


def load_trips_csv(
    spark: SparkSession, data_dir: str, pattern: str = trips.CSV_PATH_PATTERN
) -> DataFrame:
    """Load the staged trip files whose path matches a pattern, and return the typed table."""
    return spark.table(_load_trips(spark, data_dir, pattern))


def rejected_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged trip files, and return the quarantined records with rejection reasons."""
    return spark.table(quarantine_table_name(_load_trips(spark, data_dir, None)))


def reload_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the matching trip files, truncate, load all files, and return stats for each phase."""
    folder = unpack_stage(spark, data_dir, "trips")
    table = f"{tables.create_scratch_database(spark, 'rides')}.trips"

    def snapshot_stats(phase: str) -> DataFrame:
        stats_df = trips.summarize_load(spark.table(table))
        return checkpoint(stats_df.select(F.lit(phase).alias("phase"), "*"))

    trips.load_trips(spark, folder, table, trips.CSV_PATH_PATTERN)
    phase_stats = [snapshot_stats("loaded")]
    tables.truncate_table(spark, table)
    tables.truncate_table(spark, quarantine_table_name(table))
    phase_stats.append(snapshot_stats("truncated"))
    trips.load_trips(spark, folder, table)
    phase_stats.append(snapshot_stats("reloaded"))
    return reduce(DataFrame.unionByName, phase_stats)


def load_weather_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged weather files into a variant table, and return its elements as JSON text."""
    return spark.table(_load_weather(spark, data_dir)).selectExpr(
        "file_path",
        "to_json(v) AS v",
        f"{variants.extract_field('v', 'station')} AS station",
        f"{variants.extract_field('v', 'obsTime')} AS obs_time",
    )


def rejected_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged weather files, and return the quarantined files with rejection reasons."""
    return spark.table(quarantine_table_name(_load_weather(spark, data_dir)))


def load_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded review files by their header names, and return the typed table."""
    table = f"{tables.create_scratch_database(spark, 'feedback')}.reviews"
    headed_csv.load_reviews(spark, unpack_stage(spark, data_dir, "reviews"), table)
    return spark.table(table)


def detect_review_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each uploaded review file from all its values."""
    return headed_csv.infer_column_types(read_staged_files(spark, data_dir, "reviews"))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the uploaded review files, using a schema inferred from the data."""
    files_df = read_staged_files(spark, data_dir, "reviews")
    return headed_csv.parse_typed_records(
        files_df, headed_csv.infer_merged_schema(files_df)
    )


def files_to_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on the staged files, and return the table of trips per weather condition."""
    summary_table = summarize_files(
        spark,
        unpack_stage(spark, data_dir, "trips"),
        unpack_stage(spark, data_dir, "weather"),
        tables.create_scratch_database(spark, "rides"),
        tables.create_scratch_database(spark, "weather"),
    )
    return spark.table(summary_table)


def _load_trips(spark: SparkSession, data_dir: str, pattern: str | None) -> str:
    table = f"{tables.create_scratch_database(spark, 'rides')}.trips"
    trips.create_trips_table(spark, table)
    trips.load_trips(spark, unpack_stage(spark, data_dir, "trips"), table, pattern)
    return table


def _load_weather(spark: SparkSession, data_dir: str) -> str:
    table = f"{tables.create_scratch_database(spark, 'weather')}.raw"
    load_weather(spark, unpack_stage(spark, data_dir, "weather"), table)
    return table

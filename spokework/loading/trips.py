"""Load headerless trip CSV files and quarantine invalid records."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.plans.sizing import rebalance_small_input
from spokework.schemas import TRIPS_SCHEMA, to_ddl
from spokework.sources import files, tables
from spokework.sources.delimited import CsvFormat, parse_lines
from spokework.sources.loads import (
    is_rejected,
    new_files,
    exclude_loaded_files,
    quarantine_table_name,
    sorted_out,
)

# The CSV dialect of trip files, and the path filter for routine loads.
TRIP_FORMAT = CsvFormat(delimiter=",", quote='"', escape="\\", null_texts=("",))
CSV_PATH_PATTERN = ".*csv.*"

LINEAGE_COLUMNS = {"file_path": "string", "line_no": "bigint"}
LOADED_COLUMNS = {**LINEAGE_COLUMNS, **TRIPS_SCHEMA}
REJECTED_COLUMNS = {**LINEAGE_COLUMNS, "line": "string", "reason": "string"}


def create_trips_table(spark: SparkSession, table: str) -> None:
    """Create an empty trips table and its quarantine table, replacing any existing ones."""
    tables.create_table(spark, table, to_ddl(LOADED_COLUMNS))
    tables.create_table(spark, quarantine_table_name(table), to_ddl(REJECTED_COLUMNS))


def load_trips(
    spark: SparkSession,
    folder: str,
    table: str,
    pattern: str | None = None,
    csv_format: CsvFormat = TRIP_FORMAT,
) -> None:
    """Append records from new files whose path matches ``pattern`` to a trips table.

    Rejected records go to ``<table>_rejected`` with their file, line and reason, as do files that
    cannot be read under their name. Both tables are created if they do not exist. The load is
    idempotent: rerunning it, or resuming after a failure, never duplicates a file's records.
    """
    quarantine_table = quarantine_table_name(table)
    tables.ensure_table(spark, table, to_ddl(LOADED_COLUMNS))
    tables.ensure_table(spark, quarantine_table, to_ddl(REJECTED_COLUMNS))
    with (
        new_files(
            files.read_lines(spark, folder, pattern), folder, pattern, table
        ) as lines,
        accepted_and_rejected(lines, csv_format) as (accepted_df, rejected_df),
    ):
        tables.append_rows(
            exclude_loaded_files(quarantine_table, rejected_df), quarantine_table
        )
        tables.append_rows(accepted_df, table)


@contextmanager
def accepted_and_rejected(
    lines: DataFrame, csv_format: CsvFormat = TRIP_FORMAT
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse the output of ``files.read_lines`` once and yield the accepted and rejected records."""
    parsed_df = parse_lines(files.with_line_ids(lines), TRIPS_SCHEMA, csv_format)
    line_columns = {
        "is_empty": F.col("line") == "",
        "line": F.expr("nvl2(reason, line, NULL)"),
    }
    with sorted_out(
        parsed_df.withColumns(line_columns).drop("field_count")
    ) as materialized_df:
        records = files.with_line_numbers(materialized_df).where(~F.col("is_empty"))
        rejected_df = records.where(is_rejected()).select(*REJECTED_COLUMNS)
        yield records.where(~is_rejected()).select(*LOADED_COLUMNS), rejected_df


def validate_files(
    trip_files: DataFrame, csv_format: CsvFormat = TRIP_FORMAT
) -> DataFrame:
    """Count the records a load would accept, pad, truncate and reject in each file.

    ``trip_files`` has one row per file, with ``file_path`` and ``content``.
    """
    # Strip the byte-order mark to match the reader used for loads.
    content = F.regexp_replace("content", "\\A\ufeff", "")
    lines = trip_files.select(
        "file_path", F.posexplode(F.split(content, "\n")).alias("lines_before", "line")
    )
    is_record = F.col("line") != ""
    is_invalid = F.col("reason").isNotNull()
    is_accepted = is_record & ~is_invalid
    line_no = F.col("lines_before").cast("bigint") + 1
    return (
        parse_lines(rebalance_small_input(lines), TRIPS_SCHEMA, csv_format)
        .groupBy("file_path")
        .agg(
            F.count_if(is_record).alias("records"),
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(is_invalid).alias("rejected"),
            F.count_if(is_accepted & (F.col("field_count") < len(TRIPS_SCHEMA))).alias(
                "short_records"
            ),
            F.count_if(is_accepted & (F.col("field_count") > len(TRIPS_SCHEMA))).alias(
                "long_records"
            ),
            F.min(F.when(is_invalid, line_no)).alias("first_rejected_line"),
        )
    )


def summarize_load(trips_df: DataFrame) -> DataFrame:
    """Return a one-row summary of loaded trips: row and file counts, total duration, time range."""
    return trips_df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("file_path").alias("file_count"),
        F.coalesce(F.sum("tripduration"), F.lit(0)).alias("duration_sum"),
        F.min("starttime").alias("first_start"),
        F.max("starttime").alias("last_start"),
    )

"""Load weather JSON files into a table with one variant column."""

from pyspark.sql import SparkSession

from spokework.functions.variants import allow_duplicate_json_keys
from spokework.schemas import to_ddl
from spokework.sources import files, tables
from spokework.sources.json_files import split_json_files
from spokework.sources.loads import (
    REJECTED_FILES_SCHEMA,
    append_or_quarantine,
    new_files,
    quarantine_table_name,
)

RAW_COLUMNS = {"file_path": "string", "v": "variant"}


def create_weather_table(spark: SparkSession, table: str) -> None:
    """Create an empty raw weather table and its quarantine table, replacing any existing ones."""
    tables.create_table(spark, table, to_ddl(RAW_COLUMNS))
    tables.create_table(spark, quarantine_table_name(table), REJECTED_FILES_SCHEMA)


def load_weather(
    spark: SparkSession, folder: str, table: str, pattern: str | None = None
) -> None:
    """Append the JSON elements of new matching files to a table, and quarantine invalid files."""
    tables.ensure_table(spark, table, to_ddl(RAW_COLUMNS))
    tables.ensure_table(spark, quarantine_table_name(table), REJECTED_FILES_SCHEMA)
    files_df = files.read_text_files(spark, folder, pattern)
    with new_files(
        files_df, folder, pattern, table
    ) as new_files_df, allow_duplicate_json_keys(spark):
        append_or_quarantine(
            split_json_files(new_files_df), table, RAW_COLUMNS, origin=["file_path"]
        )

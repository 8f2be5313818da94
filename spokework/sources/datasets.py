"""The service's input tables, each stored as a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from spokework.schemas import INPUT_SCHEMAS, to_ddl
from spokework.sources import folders, tables


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def register_table(spark: SparkSession, data_dir: str, name: str, database: str) -> str:
    """Register an input as an external table for views to query, and return its qualified name."""
    table = f"{database}.{name}"
    location = folders.qualify_path(spark, f"{data_dir}/{name}.parquet")
    tables.set_table_location(spark, table, to_ddl(INPUT_SCHEMAS[name]), location)
    return table

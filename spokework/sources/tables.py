"""Manage Parquet tables and views in the session catalog.

Tables are external and named ``database.table``. Replacing or truncating a table points it at a
new directory under the database location and leaves the old files in place, so a failed write
loses no data and a table can be replaced by a query that reads from it.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.functions.quoting import quote_identifier, string_literal
from spokework.plans.workspace import get_shared_dir, generate_unique_name
from spokework.sources import folders


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {string_literal(location)}"
    )


def create_scratch_database(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named database in the shared directory and return its name."""
    name = generate_unique_name(purpose)
    create_database(spark, name, f"{get_shared_dir(spark)}/{name}")
    return name


def ensure_table(spark: SparkSession, table: str, columns: str) -> None:
    """Create an empty table with the given column definitions if it does not exist."""
    if not spark.catalog.tableExists(table):
        create_table(spark, table, columns)


def create_table(spark: SparkSession, table: str, columns: str) -> None:
    """Create an empty table with the given column definitions, replacing any existing table."""
    location = new_table_location(spark, table)
    folders.make_dirs(spark, location)
    set_table_location(spark, table, columns, location)


def truncate_table(spark: SparkSession, table: str) -> None:
    """Remove all rows from a table, preserving its schema."""
    create_table(spark, table, get_column_definitions(spark, table))


def replace_table(rows: DataFrame, table: str, columns: str | None = None) -> None:
    """Create or replace a table with ``rows``, which may be derived from the same table.

    Pass DDL column definitions as ``columns`` to declare default values.
    """
    spark = rows.sparkSession
    location = new_table_location(spark, table)
    rows.write.parquet(location)
    set_table_location(
        spark, table, columns or rows.schema.toNullable().toDDL(), location
    )


def append_rows(rows: DataFrame, table: str) -> None:
    """Append ``rows`` by column name. Missing columns get their default value, or null."""
    escaped_table = quote_identifier(table).replace("{", "{{").replace("}", "}}")
    rows.sparkSession.sql(
        f"INSERT INTO {escaped_table} BY NAME SELECT * FROM {{rows}}", rows=rows
    )


def create_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or replace a non-materialized view."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_identifier(view)} AS {query}")


def share_objects(spark: SparkSession, objects: Iterable[str], database: str) -> None:
    """Expose tables and views as views in another database, so readers see later changes."""
    for name in objects:
        shared_name = f"{database}.{name.rpartition('.')[2]}"
        create_view(spark, shared_name, f"SELECT * FROM {quote_identifier(name)}")


def run_sql(
    spark: SparkSession, text: str, values: Mapping[str, Any] | Sequence[Any]
) -> DataFrame:
    """Run parameterized SQL, binding ``values`` to ``:name`` or ``?`` markers without interpolation.

    Naive datetimes are bound as ``TIMESTAMP_NTZ`` (wall-clock time).
    """

    def to_sql_arg(value: Any) -> Any:
        if isinstance(value, datetime) and value.tzinfo is None:
            return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")
        return value

    if isinstance(values, Mapping):
        return spark.sql(
            text, args={name: to_sql_arg(value) for name, value in values.items()}
        )
    return spark.sql(text, args=[to_sql_arg(value) for value in values])


def set_table_location(
    spark: SparkSession, table: str, columns: str, location: str
) -> None:
    """Point ``table`` at a Parquet directory, atomically if its schema is unchanged."""
    quoted_table = quote_identifier(table)
    location_literal = string_literal(location)
    if spark.catalog.tableExists(table):
        is_external = describe_table(spark, table)["type"] == "EXTERNAL"
        if is_external and get_column_definitions(spark, table) == columns:
            spark.sql(f"ALTER TABLE {quoted_table} SET LOCATION {location_literal}")
            return
        unregister_table(spark, table)
    spark.sql(
        f"CREATE TABLE {quoted_table} ({columns}) USING parquet LOCATION {location_literal}"
    )


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop a table or view from the catalog. Raises for managed tables to avoid deleting data."""
    table_type = describe_table(spark, name)["type"]
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is a managed table; dropping it would delete its files"
        )
    spark.sql(
        f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {quote_identifier(name)}"
    )


def describe_table(spark: SparkSession, name: str) -> dict[str, Any]:
    """Return the catalog metadata for a table or view."""
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {quote_identifier(name)} AS JSON").collect()[0][0]
    )


def get_column_definitions(spark: SparkSession, table: str) -> str:
    """Return a table's column names, types and defaults as DDL for ``CREATE TABLE``."""
    return spark.table(table).schema.toDDL()


def get_table_root_dir(spark: SparkSession, table: str) -> str:
    """Return the parent directory of a table's current and previous locations."""
    database, _, name = table.rpartition(".")
    location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{location}/{name.lower()}"


def new_table_location(spark: SparkSession, table: str) -> str:
    """Generate a unique directory path for a table's data files."""
    return f"{get_table_root_dir(spark, table)}/{generate_unique_name('state')}"

"""Load uploaded CSV files, resolving columns from each file's own header row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.functions.conversions import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    cast_exact_text,
    matches_pattern,
)
from spokework.functions.quoting import backticked
from spokework.functions.text import ascii_lower
from spokework.plans.reuse import with_column_no_pushdown
from spokework.plans.sizing import rebalance_small_input
from spokework.schemas import REVIEWS_SCHEMA, to_ddl
from spokework.sources import files, tables
from spokework.sources.delimited import CsvFormat, split_files_with_header
from spokework.sources.loads import (
    REJECTED_FILES_SCHEMA,
    new_files,
    quarantine_table_name,
)

UPLOAD_FORMAT = CsvFormat()


def load_reviews(
    spark: SparkSession, folder: str, table: str, pattern: str | None = None
) -> None:
    """Append records from new review files matching ``pattern`` to a table, creating it if needed.

    Files that cannot be read under their name are quarantined in ``<table>_rejected``.
    """
    tables.ensure_table(spark, table, to_ddl({"file_path": "string", **REVIEWS_SCHEMA}))
    tables.ensure_table(spark, quarantine_table_name(table), REJECTED_FILES_SCHEMA)
    files_df = files.read_text_files(spark, folder, pattern)
    with new_files(files_df, folder, pattern, table) as new_files_df:
        tables.append_rows(parse_typed_records(new_files_df, REVIEWS_SCHEMA), table)


def parse_typed_records(
    files_df: DataFrame,
    schema: Mapping[str, str],
    csv_format: CsvFormat = UPLOAD_FORMAT,
) -> DataFrame:
    """Parse each data record into ``file_path`` and the columns of ``schema``.

    Header names are matched case-insensitively. Columns missing from a file are null, as are
    values that cannot be cast to the column's type.
    """
    header_names = F.transform("header", ascii_lower)
    field_indices = F.transform(
        F.lit(list(schema)).cast("array<string>"),
        lambda name: F.array_position(header_names, ascii_lower(name)).cast("int") - 1,
    )
    indexed_df = split_files_with_header(files_df, csv_format).withColumn(
        "places", field_indices
    )
    records = rebalance_small_input(
        indexed_df.select("file_path", "places", F.explode("records").alias("record"))
    )
    cast_exprs = [
        f"{cast_exact_text(f'get(fields, places[{index}])', sql_type)} AS {backticked(name)}"
        for index, (name, sql_type) in enumerate(schema.items())
    ]
    fields_df = with_column_no_pushdown(
        records, "fields", csv_format.values(F.col("record"))
    )
    return fields_df.selectExpr("file_path", *cast_exprs)


def infer_column_types(
    files_df: DataFrame, csv_format: CsvFormat = UPLOAD_FORMAT
) -> DataFrame:
    """Return each file's columns with their non-null count and narrowest type that fits all values.

    The types are ``integer``, ``float``, ``date`` and ``string``. An empty column is ``string``.
    """
    inferred_type = _first_matching_type(
        integer=matches_pattern("value", INTEGER_PATTERN),
        float=matches_pattern("value", DECIMAL_PATTERN),
        date=_is_castable("date"),
    )
    position = (F.col("place") + 1).alias("column_position")
    return (
        _cells(files_df, csv_format)
        .groupBy(
            "file_path", position, F.coalesce("name", F.lit("")).alias("column_name")
        )
        .agg(inferred_type.alias("detected_type"), F.count("value").alias("filled"))
    )


def infer_merged_schema(
    files_df: DataFrame, csv_format: CsvFormat = UPLOAD_FORMAT
) -> dict[str, str]:
    """Infer one schema that fits every value in all files, for use with ``parse_typed_records``."""
    inferred_type = _first_matching_type(
        **{
            sql_type: _is_castable(sql_type)
            for sql_type in ("bigint", "double", "date")
        }
    )
    columns_df = (
        _cells(files_df, csv_format)
        .where(F.col("name").isNotNull())
        .groupBy(ascii_lower(F.col("name")).alias("name"))
        .agg(inferred_type.alias("kind"), F.avg("place").alias("place"))
        .orderBy("place", "name")
    )
    return {row.name: row.kind for row in columns_df.collect()}


def _cells(files_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Unpivot records into header ``name`` and ``value`` rows, keeping headers with no data."""
    records = split_files_with_header(files_df, csv_format).select(
        "file_path", "header", F.explode_outer("records").alias("record")
    )
    return (
        with_column_no_pushdown(
            rebalance_small_input(records), "fields", csv_format.values(F.col("record"))
        )
        .select("file_path", "fields", F.posexplode("header").alias("place", "name"))
        .withColumn("value", F.get("fields", F.col("place")))
    )


def _is_castable(sql_type: str) -> str:
    return f"{cast_exact_text('value', sql_type)} IS NOT NULL"


def _first_matching_type(**predicates: str) -> Column:
    """Return the first type whose predicate matches all non-null group values, or ``string``."""
    non_null_count = F.count("value")
    inferred_type = F.when(non_null_count == 0, "string")
    for type_name, predicate in predicates.items():
        inferred_type = inferred_type.when(
            F.count_if(F.expr(predicate)) == non_null_count, type_name
        )
    return inferred_type.otherwise("string")

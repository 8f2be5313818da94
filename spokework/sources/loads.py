"""Shared helpers for catalog table loads: quarantining bad input and loading each file only once."""

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.functions.quoting import string_literal
from spokework.operators.lookup import LookupTable
from spokework.plans.workspace import temporary_folder
from spokework.schemas import to_ddl
from spokework.sources import files, tables
from spokework.sources.snapshots import SnapshotStore

REJECTED_FILES_SCHEMA = "file_path string, reason string"

# Table scans skip this subdirectory. Truncating the table leaves it behind with the old data.
_LOADED_FILES_LEDGER = "_loaded_files"


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that records input rejected while loading ``table``."""
    return f"{table}_rejected"


@contextmanager
def new_files(
    scan: DataFrame, folder: str, pattern: str | None, table: str
) -> Iterator[DataFrame]:
    """Yield ``scan`` filtered to the files that have not yet been loaded into ``table``.

    Previously loaded files are not opened. They are tracked in a small ledger of paths, and the new
    paths are committed to it when the block succeeds. The table itself is only checked after a
    failed load. Matching files that cannot be scanned are recorded in the quarantine table, which
    must already exist.
    """
    spark = scan.sparkSession
    ledger = SnapshotStore(
        spark,
        f"{tables.describe_table(spark, table)['location']}/{_LOADED_FILES_LEDGER}",
    )
    loaded_paths_df = (
        ledger.read_all(schema="file_path string") if ledger.exists() else None
    )

    def get_new_paths() -> DataFrame:
        paths_df = files.list_scanned_paths(scan, folder, pattern)
        return (
            paths_df
            if loaded_paths_df is None
            else paths_df.join(loaded_paths_df.hint("merge"), "file_path", "left_anti")
        )

    if not ledger.is_settled() and spark.table(table).inputFiles():
        pending_df = _filter_by_paths(
            scan, exclude_loaded_files(table, get_new_paths())
        )
    else:
        pending_df = (
            scan if loaded_paths_df is None else _filter_by_paths(scan, get_new_paths())
        )

    with ledger.publishing() as path, ThreadPoolExecutor(1) as executor:
        ledger_future = executor.submit(
            lambda: get_new_paths().write.parquet(f"{path}/rows")
        )
        if (hidden_df := files.list_hidden_files(spark, folder, pattern)) is not None:
            tables.append_rows(
                exclude_loaded_files(quarantine_table_name(table), hidden_df),
                quarantine_table_name(table),
            )
        yield pending_df
        ledger_future.result()


def exclude_loaded_files(
    table: str, rows: DataFrame, origin: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Drop rows whose source file is already in ``table``; a truncated table reloads all files."""
    loaded_df = rows.sparkSession.table(table).select(*origin)
    if not loaded_df.inputFiles():
        return rows
    return LookupTable(loaded_df.distinct(), origin).attach(rows, "left_anti")


def is_rejected() -> Column:
    """Return a predicate for the rows from ``sorted_out`` that have a rejection ``reason``."""
    return F.col("is_rejected")


@contextmanager
def sorted_out(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in the shared directory for the duration of the block.

    The data is partitioned by ``is_rejected`` (whether a row has a ``reason``), so filters on that
    column benefit from partition pruning.
    """
    flagged_df = rows.withColumn("is_rejected", F.col("reason").isNotNull())
    with temporary_folder(rows.sparkSession, "load") as folder:
        flagged_df.write.partitionBy("is_rejected").parquet(f"{folder}/rows")
        yield rows.sparkSession.read.schema(flagged_df.schema).parquet(f"{folder}/rows")


def append_or_quarantine(
    rows: DataFrame, table: str, columns: Mapping[str, str], origin: Sequence[str]
) -> None:
    """Append rows without a rejection ``reason`` to ``table`` and quarantine the rest.

    Each rejected ``origin`` is recorded once, along with its reason. Missing tables are created.
    """
    spark = rows.sparkSession
    quarantine_table = quarantine_table_name(table)
    with sorted_out(rows) as staged_df:
        rejected_df = staged_df.where(is_rejected()).select(*origin, "reason")
        tables.ensure_table(
            spark, quarantine_table, rejected_df.schema.toNullable().toDDL()
        )
        tables.ensure_table(spark, table, to_ddl(columns))
        tables.append_rows(
            exclude_loaded_files(quarantine_table, rejected_df, origin),
            quarantine_table,
        )
        tables.append_rows(
            staged_df.where(~is_rejected()).drop("reason", "is_rejected"), table
        )


def _filter_by_paths(scan: DataFrame, paths_df: DataFrame) -> DataFrame:
    # Collecting is safe because Spark already holds every scanned file path on the driver.
    path_literals = ", ".join(
        string_literal(row.file_path) for row in paths_df.collect()
    )
    return scan.where(f"file_path IN ({path_literals})" if path_literals else "false")

"""Write, list and read directories of raw files on the executors.

All functions identify a file by ``file_path``, its path relative to the root directory.
"""

import gzip
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokework.operators.lookup import LookupTable
from spokework.plans.batches import BATCH_BYTES, limit_arrow_batch_size
from spokework.plans.sizing import (
    TARGET_TASK_BYTES,
    get_core_count,
    estimate_input_bytes,
    rebalance_small_input,
    estimate_task_count,
)
from spokework.plans.workspace import checkpoint
from spokework.sources import folders
from spokework.sources.file_names import (
    BUCKET_DIR_PATTERN,
    decode_stored_path,
    is_hidden,
    stored_path,
)
from spokework.sources.stores import new_file, resolve_file_system, read_file

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_LISTING_SCHEMA = (
    "stored_path string, is_folder boolean, size_bytes bigint, modified_second bigint"
)

# Non-splittable formats, their typical compression ratio on text, and a size too small to cause skew.
_COMPRESSED_EXTENSIONS = ("gz", "deflate", "zst", "lz4", "snappy")
_TYPICAL_COMPRESSION_RATIO = 4
_SMALL_FILE_BYTES = 1024 * 1024

# Holds in-progress writes and partial files left behind by lost executors.
_STAGING_DIR = "_~drafts"

_HIDDEN_REASON = (
    "not read: a name in its path begins with _ or ., has a colon or marks a copy"
)


def write_files(
    files_df: DataFrame, folder: str, *, compress: bool = True, buckets: int = 32
) -> None:
    """Write rows of ``file_path``, ``content`` and ``modified_at`` as files under ``folder``.

    Any path is supported; see ``file_names``. All writes to a directory must use the same
    ``buckets``, which is also the number of tasks that can list it in parallel. With ``compress``,
    paths ending in ``.gz`` are gzipped. Files only become visible once complete, so the directory
    can be watched during the write. An existing file is skipped if its content is identical and
    raises an error otherwise. ``modified_at`` is interpreted as UTC and set on mounted file systems.
    """
    if not 1 <= buckets <= 4096:
        raise ValueError("buckets must be from 1 to 4096")
    folders.make_dirs(files_df.sparkSession, folder)
    uri = folders.qualify_path(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_system, root = resolve_file_system(uri)
        for batch in batches:
            for file_path, content, mtime in batch.itertuples(index=False):
                if compress and file_path.endswith(".gz"):
                    content = gzip.compress(content, compresslevel=1, mtime=0)
                path = f"{root}/{stored_path(file_path, buckets)}"
                if not file_system.get_file_info(path).is_file:
                    with new_file(
                        file_system, path, f"{root}/{_STAGING_DIR}", mtime
                    ) as stream:
                        stream.write(content)
                elif read_file(file_system, path) != content:
                    raise FileExistsError(f"{file_path} exists with other content")
        yield from ()

    mtime_col = F.expr(f"bigint(floor((modified_at - {_EPOCH})::decimal(20, 6)))")
    df = rebalance_small_input(
        files_df.select("file_path", F.col("content").cast("binary"), mtime_col)
    )
    with limit_arrow_batch_size(files_df.sparkSession):
        df.mapInPandas(write_partition, "nothing int").write.format("noop").mode(
            "append"
        ).save()


def list_files(
    spark: SparkSession, folder: str, *, spread_levels: int = 1
) -> DataFrame:
    """List each file's ``file_path``, ``size_bytes`` and ``modified_at`` (UTC) without reading it.

    Unlike Spark's file sources, this includes empty and hidden files and does not collect the
    listing on the driver: subdirectories at depth ``spread_levels`` are distributed across tasks.
    """
    modified_at = F.expr(
        f"timestampadd(SECOND, modified_second, {_EPOCH}) AS modified_at"
    )
    return _list_files(spark, folder, spread_levels).select(
        "file_path", "size_bytes", modified_at
    )


def list_hidden_files(
    spark: SparkSession, folder: str, pattern: str | None
) -> DataFrame | None:
    """Return ``file_path`` and ``reason`` for the matching files that the text readers skip.

    Returns None if the directory contains only ``write_files`` output, which is never hidden.
    """
    if all(
        re.fullmatch(f"{BUCKET_DIR_PATTERN}|{_STAGING_DIR}", name)
        for name in folders.list_dir(spark, folder)
    ):
        return None
    is_skipped = is_hidden(F.col("stored_path")) & path_matches(
        F.col("file_path"), pattern
    )
    skipped_df = _list_files(spark, folder).where(is_skipped)
    return skipped_df.select("file_path", F.lit(_HIDDEN_REASON).alias("reason"))


def read_binary_files(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> DataFrame:
    """Read matching files, including empty ones, as ``file_path`` and binary ``content``."""
    uri = folders.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_system, root = resolve_file_system(uri)
        for batch in batches:
            for _, chunk in batch.groupby(batch["size_bytes"].cumsum() // BATCH_BYTES):
                content = [
                    read_file(file_system, f"{root}/{path}")
                    for path in chunk["stored_path"]
                ]
                yield chunk[["file_path"]].assign(content=content)

    listing_df = _list_files(spark, folder).where(
        path_matches(F.col("file_path"), pattern)
    )
    # Checkpoint the listing so that a retried task reads the same files even if more have arrived.
    checkpointed_df = checkpoint(
        listing_df.select("file_path", "stored_path", "size_bytes")
    )
    total_bytes = checkpointed_df.agg(F.sum("size_bytes")).first()[0] or 0
    repartitioned_df = checkpointed_df.repartition(
        max(get_core_count(spark), total_bytes // TARGET_TASK_BYTES), "file_path"
    )
    return repartitioned_df.mapInPandas(
        read_partition, "file_path string, content binary"
    )


def read_text_files(
    spark: SparkSession,
    folder: str,
    pattern: str | None = None,
    *,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read each matching file as one row of ``file_path`` and decompressed text ``content``.

    With ``batch_bytes``, returns a stream whose micro-batches read files up to that total size and
    defer the rest to the next batch. Files reported by ``list_hidden_files`` are not read.
    """
    files_df = _scan_text(spark, folder, pattern, batch_bytes, wholetext="true")
    return files_df.select("file_path", F.col("value").alias("content"))


def read_lines(
    spark: SparkSession,
    folder: str,
    pattern: str | None = None,
    *,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read each line as a row of ``file_path``, ``split_start``, ``packed_bytes`` and ``line``.

    A large uncompressed file is read by multiple tasks; ``split_start`` identifies each split. A
    compressed file is read by a single task, and ``packed_bytes`` is its size (0 for other files).
    See ``read_text_files`` for ``batch_bytes``.
    """
    lines_df = _scan_text(spark, folder, pattern, batch_bytes, lineSep="\n")
    return lines_df.withColumnRenamed("value", "line")


def with_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add ``line_id``, consecutive within each split, to rows directly from ``read_lines``.

    Once the IDs are assigned, the rows are safe to shuffle. Lines from compressed files large enough
    to cause straggler tasks are repartitioned across all cores; no other lines are shuffled.
    """
    bytes_per_core = estimate_input_bytes(lines_df) // get_core_count(
        lines_df.sparkSession
    )
    is_oversized = F.col("packed_bytes") > max(
        bytes_per_core // _TYPICAL_COMPRESSION_RATIO, _SMALL_FILE_BYTES
    )
    regular_df, oversized_df = (
        lines_df.where(condition).withColumn("line_id", F.monotonically_increasing_id())
        for condition in (~is_oversized, is_oversized)
    )
    repartitioned_df = oversized_df.repartition(
        estimate_task_count(lines_df), "line_id"
    )
    return regular_df.unionByName(repartitioned_df).drop("packed_bytes")


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Replace ``split_start`` and ``line_id`` with ``line_no``, the 1-based line number per file.

    Only one row per split is shuffled to compute the split offsets. ``lines_df`` is read twice, so
    it must be materialized to keep the IDs stable across both reads.
    """
    split_keys = ["file_path", "split_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("line_id").alias("last_id"))
        .select(*split_keys, (cumulative_lines - F.col("last_id")).alias("line_shift"))
    )
    return (
        LookupTable(offsets_df, split_keys)
        .attach(lines_df, "inner")
        .withColumn("line_no", F.col("line_id") + F.col("line_shift"))
        .drop("split_start", "line_id", "line_shift")
    )


def path_matches(file_path: Column, pattern: str | None) -> Column:
    """Return whether the full path matches the regex ``pattern``; None matches every path."""
    return F.lit(True) if pattern is None else file_path.rlike(rf"\A(?:{pattern})\z")


def relative_file_path(
    spark: SparkSession, folder: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Return the URI in ``uri_col`` (by default the row's source file) relative to ``folder``."""
    return F.substr(uri_col, F.lit(len(folders.to_uri(spark, folder).rstrip("/")) + 2))


def list_scanned_paths(scan: DataFrame, folder: str, pattern: str | None) -> DataFrame:
    """Return the ``file_path`` of each input file of a text scan, without opening any files."""
    spark = scan.sparkSession
    input_files = folders.fetch_paths(spark, scan._jdf.inputFiles())
    uris = pa.array([uri.replace(":///", ":/", 1) for uri in input_files], pa.string())
    uris_df = spark.createDataFrame(pa.table({"uri": uris})).coalesce(1)
    return _filter_readable_files(
        uris_df, relative_file_path(spark, folder, "uri"), pattern
    )


def _scan_text(
    spark: SparkSession,
    folder: str,
    pattern: str | None,
    batch_bytes: int | None,
    **options: str,
) -> DataFrame:
    reader = spark.read
    if batch_bytes is not None:
        # By default, a file stream ignores files over a week older than the newest one it has seen.
        reader = spark.readStream.options(
            maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
        )
    df = reader.load(
        folder, "text", "value string", recursiveFileLookup="true", **options
    )
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    is_compressed = F.substring_index("_metadata.file_name", ".", -1).isin(
        *_COMPRESSED_EXTENSIONS
    )
    compressed_bytes = (
        F.when(is_compressed, F.col("_metadata.file_size"))
        .otherwise(0)
        .alias("packed_bytes")
    )
    return _filter_readable_files(
        df,
        relative_file_path(spark, folder),
        pattern,
        split_start,
        compressed_bytes,
        "value",
    )


def _filter_readable_files(
    df: DataFrame,
    stored_path_col: Column,
    pattern: str | None,
    *extra_cols: Column | str,
) -> DataFrame:
    # File metadata predicates are pushed down to the listing, so excluded files are never opened.
    file_path = decode_stored_path(stored_path_col, in_uri=True)
    readable_df = df.where(
        ~is_hidden(stored_path_col) & path_matches(file_path, pattern)
    )
    return readable_df.select(file_path.alias("file_path"), *extra_cols)


def _list_files(spark: SparkSession, folder: str, spread_levels: int = 1) -> DataFrame:
    uri = folders.qualify_path(spark, folder)
    entries_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS stored_path",
        "true AS is_folder",
        "0L AS size_bytes",
        "0L AS modified_second",
    )
    for _ in range(spread_levels):
        expanded_df = _expand_directories(entries_df, uri, recursive=False)
        entries_df = expanded_df.repartition(get_core_count(spark), "stored_path")
    stored_path_col = F.col("stored_path")
    return (
        _expand_directories(entries_df, uri, recursive=True)
        .where(~F.col("is_folder") & ~stored_path_col.startswith(f"{_STAGING_DIR}/"))
        .withColumn("file_path", decode_stored_path(stored_path_col))
    )


def _expand_directories(entries_df: DataFrame, uri: str, recursive: bool) -> DataFrame:
    def expand_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_system, root = resolve_file_system(uri)

        def to_listing_row(info: fs.FileInfo) -> tuple:
            path = info.path[len(root) :].lstrip("/")
            mtime = (info.mtime_ns or 0) // 10**9
            return path, not info.is_file, info.size or 0, mtime

        for batch in batches:
            yield batch[~batch["is_folder"]]
            for path in batch.loc[batch["is_folder"], "stored_path"]:
                selector = fs.FileSelector(f"{root}/{path}", recursive=recursive)
                listing_rows = map(to_listing_row, file_system.get_file_info(selector))
                yield pd.DataFrame(listing_rows, columns=batch.columns)

    return entries_df.mapInPandas(expand_partition, _LISTING_SCHEMA)

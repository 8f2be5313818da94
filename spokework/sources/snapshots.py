"""Publish job output as versioned Parquet snapshots.

A job writes to a new directory and adds a commit marker once the write is complete. As a result,
readers never see a partial snapshot, a job can read the snapshot it is replacing, and a failed run
leaves the previous snapshot intact. Nothing is overwritten or deleted.

Commit markers are stored together, 1,000 per directory, to avoid a file system call per snapshot.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.plans.workspace import generate_unique_name
from spokework.sources import files, folders
from spokework.sources.buckets import BucketSpec, read_buckets, write_buckets

_COMMIT_MARKERS_DIR = "_published"
_MAIN_TABLE = "rows"
_METADATA_FILE = "_notes.json"


def write_and_read(
    rows: DataFrame, path: str, buckets: BucketSpec | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and return a DataFrame that reads from it."""
    if buckets is None:
        rows.write.parquet(path)
    else:
        write_buckets(rows, path, buckets)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_snapshot_metadata(
    spark: SparkSession, path: str, metadata: Mapping[str, Any]
) -> None:
    """Write a small JSON metadata file for the snapshot being published at ``path``."""
    folders.write_text(spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata))


class SnapshotStore:
    """Versioned snapshots in one directory, each holding one table or several named tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def published(self) -> dict[int, str]:
        """Return the path of each published snapshot, keyed by version in ascending order."""
        return {
            _parse_version(name): f"{self.folder}/{name}"
            for name in sorted(self._newest_first())
        }

    def latest_number(self) -> int:
        """Return the latest published version, or -1 if there is none."""
        return next(map(_parse_version, self._newest_first()), -1)

    def exists(self) -> bool:
        """Return whether any snapshot has been published."""
        return self.latest_number() >= 0

    def is_settled(self) -> bool:
        """Return whether a published snapshot exists and no later version is uncommitted."""
        return 0 <= self.latest_number() == max(map(_parse_version, self._begun()))

    def latest_path(self) -> str:
        """Return the path of the latest snapshot."""
        for name in self._newest_first():
            return f"{self.folder}/{name}"
        raise FileNotFoundError(f"nothing has been published in {self.folder}")

    @contextmanager
    def publishing(self, version: int | None = None) -> Iterator[str]:
        """Yield a new directory and commit it as ``version`` (by default the next) on success."""
        version = self.latest_number() + 1 if version is None else version
        name = generate_unique_name(f"{version:019d}")
        folders.make_dirs(self.spark, f"{self.folder}/{name}")
        yield f"{self.folder}/{name}"
        folders.write_text(
            self.spark,
            f"{self.folder}/{_COMMIT_MARKERS_DIR}/{version // 1000:016d}/{name}",
            "",
        )

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        buckets: BucketSpec | None = None,
        **others: DataFrame,
    ) -> DataFrame:
        """Publish ``rows`` and any named tables, and return ``rows`` read back from storage."""
        with self.publishing(version) as path:
            written_df = write_and_read(rows, f"{path}/{_MAIN_TABLE}", buckets)
            for name, df in others.items():
                df.write.parquet(f"{path}/{name}")
        return written_df

    def notes(self) -> dict[str, Any]:
        """Return the latest snapshot's metadata, as written by ``write_snapshot_metadata``."""
        return json.loads(
            folders.read_text(self.spark, f"{self.latest_path()}/{_METADATA_FILE}")
        )

    def read(self, name: str = _MAIN_TABLE, schema: str | None = None) -> DataFrame:
        """Read a table from the latest snapshot, for jobs where each run replaces the last.

        Passing ``schema`` avoids a schema inference job.
        """
        return self.spark.read.load(f"{self.latest_path()}/{name}", "parquet", schema)

    def read_bucketed(self) -> tuple[DataFrame, int]:
        """Return the latest snapshot's rows with their bucketing preserved, and the bucket count."""
        return read_buckets(self.spark, f"{self.latest_path()}/{_MAIN_TABLE}")

    def read_all(self, name: str = _MAIN_TABLE, schema: str | None = None) -> DataFrame:
        """Read a table across all published snapshots, for append-only jobs.

        Spark lists the whole directory in parallel, and a path predicate selects the files.
        """
        schema = schema or self.read(name).schema
        published = set(self._newest_first())
        uncommitted = sorted(self._begun() - published)
        options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
        path_parts = F.split(files.relative_file_path(self.spark, self.folder), "/")
        is_published = (path_parts[0] <= max(published, default="")) & ~path_parts[
            0
        ].isin(uncommitted)
        snapshots_df = self.spark.read.load(self.folder, "parquet", schema, **options)
        return snapshots_df.where(is_published & (F.get(path_parts, 1) == name))

    def _begun(self) -> set[str]:
        return {
            name
            for name in folders.list_dir(self.spark, self.folder)
            if name[:19].isdigit()
        }

    def _newest_first(self) -> Iterator[str]:
        markers_dir = f"{self.folder}/{_COMMIT_MARKERS_DIR}"
        for shard in reversed(folders.list_dir(self.spark, markers_dir)):
            yield from reversed(folders.list_dir(self.spark, f"{markers_dir}/{shard}"))


def _parse_version(name: str) -> int:
    return int(name.partition("_")[0])

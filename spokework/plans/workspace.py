"""The shared directory where jobs store checkpoints and intermediate tables."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from spokework.plans.session import setting
from spokework.sources import folders

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_validated_dirs: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster session must have it,
    because a folder on one machine is neither seen by the others nor safe from their loss.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="spokework-")
    if not sc.master.startswith("local") and shared_dir not in _validated_dirs:
        _validate_shared_dir(spark, shared_dir)
        _validated_dirs.add(shared_dir)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{generate_unique_name(purpose)}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a directory at a ``new_scratch_path`` and delete it when the context exits."""
    scratch_dir = new_scratch_path(spark, purpose)
    file_system, path = folders.resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    try:
        yield scratch_dir
    finally:
        file_system.delete(path, True)


def generate_unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix, valid as a directory or database name."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _validate_shared_dir(spark: SparkSession, shared_dir: str) -> None:
    """For a mounted file system, check that tasks on all cores can read a file the driver wrote."""
    if (
        urlsplit(shared_dir).scheme
        or urlsplit(folders.qualify_path(spark, shared_dir)).scheme
    ) != "file":
        return
    probe_path = f"{shared_dir}/{generate_unique_name('probe')}"
    folders.write_text(spark, probe_path, "\n" * spark.sparkContext.defaultParallelism)
    try:
        with setting(spark, "spark.sql.files.maxPartitionBytes", "1"):
            spark.read.text(probe_path).count()
    except (PySparkException, Py4JJavaError) as exc:
        raise RuntimeError(f"{shared_dir} is not mounted on every executor") from exc

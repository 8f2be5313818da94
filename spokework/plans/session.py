"""Spark session configuration tuned for these jobs. None of the settings affect results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # Jobs checkpoint intermediate results; let Spark delete checkpoints that are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A streaming micro-batch compiles more than the default 100 classes, which the next one reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column expression costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with ``SETTINGS``, which take effect only if it starts a new session."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for actions in the context."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)

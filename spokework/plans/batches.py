"""Batching by byte size, so that a Python task's memory use does not grow with its row count."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from spokework.plans.session import setting

# Kept small because a batch is copied several times when converting between Arrow and Python.
BATCH_BYTES = 2 * 1024 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES`` for actions in the context."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def iter_row_batches(
    rows: Iterable[tuple], size_fn: Callable[[tuple], int]
) -> Iterator[list[tuple]]:
    """Yield ``rows`` in order as batches, flushing each batch once it reaches ``BATCH_BYTES``."""
    batch, buffered_bytes = [], 0
    for row in rows:
        batch.append(row)
        buffered_bytes += size_fn(row)
        if buffered_bytes >= BATCH_BYTES:
            yield batch
            batch, buffered_bytes = [], 0
    if batch:
        yield batch

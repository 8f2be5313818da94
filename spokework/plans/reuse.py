"""Helpers that prevent Spark from recomputing expensive results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_column_no_pushdown(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown of later filters that reference it.

    Catalyst pushes a filter below a projection by inlining the projected expression, once per
    reference. It cannot do that with a generator's output, so the expression is evaluated once.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))

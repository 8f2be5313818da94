"""Intermediate tables in shared storage, which truncate lineage and survive executor loss.

They are stored as Parquet, so Spark has accurate sizes when planning a join. Adaptive query
execution can also split skewed keys in a join of two such tables, which it cannot do when the join
is adjacent to an aggregation.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.operators.lookup import LookupTable
from spokework.plans import sizing
from spokework.plans.session import setting
from spokework.plans.workspace import new_scratch_path, temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

_SCAN_PLAN_NODES = ("Project", "Filter")

# Overrides the session configuration while a table is being written.
_WRITE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: both the JVM and Python hold a copy, and tasks process slices anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new directory, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    with ExitStack() as stack:
        for key, value in _WRITE_CONF.items():
            stack.enter_context(setting(spark, key, value))
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    table_ids = count()
    with temporary_folder(spark, "scratch") as folder:
        yield lambda df: stored(df, f"{folder}/{next(table_ids)}")


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Return ``df`` as a file scan, which is cheap to re-read and has a deterministic order."""
    node = df._jdf.queryExecution().optimizedPlan()
    is_repeatable = node.deterministic() and len(df._jdf.inputFiles()) > 0
    while node.nodeName() in _SCAN_PLAN_NODES:
        node = node.child()
    return df if is_repeatable and node.nodeName() == "LogicalRelation" else stored(df)


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition input too small to fill one scan task across all cores, in a fixed order."""
    if sizing.estimate_input_bytes(docs) >= sizing.TARGET_TASK_BYTES // 2:
        return docs
    repartitioned = docs.repartition(sizing.get_core_count(docs.sparkSession), "doc_id")
    return repartitioned.sortWithinPartitions("doc_id")


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Return documents whose ``doc_id`` is (``left_semi``) or is not (``left_anti``) in ``ids``.

    The measured size of ``ids`` determines the join strategy. If it is small enough to broadcast,
    the texts are not shuffled; otherwise both sides are.
    """
    return LookupTable(ids.select("doc_id"), ["doc_id"]).attach(docs, how, unique=True)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid column name collisions in text operators."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

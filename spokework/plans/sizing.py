"""DataFrame size statistics, and the partitioning and broadcast decisions based on them."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from spokework.functions.quoting import backticked
from spokework.plans.workspace import checkpoint
from spokework.sources import folders

# Compressed input bytes per task, for work that is much more expensive than the scan.
TARGET_TASK_BYTES = 32 * 1024 * 1024
MAX_TASK_BYTES = 1024 * 1024 * 1024

# Uncompressed bytes per bucket of a large table, small enough for a task to sort in memory.
TARGET_BUCKET_BYTES = 256 * 1024 * 1024

# The size Spark reports for a source with no statistics.
_UNKNOWN_BYTES = 2**63 - 1

# Upper limit for broadcasts that exceed the session's auto-broadcast threshold.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


class SizeStats(NamedTuple):
    """Row count and uncompressed size in bytes of a DataFrame."""

    rows: int
    bytes: int


def measure(rows: DataFrame) -> SizeStats:
    """Compute size statistics for ``rows`` in a single pass."""
    return SizeStats(*rows.agg(*_size_aggregates(rows)).collect()[0])


def checkpoint_with_stats(rows: DataFrame) -> tuple[DataFrame, SizeStats]:
    """Checkpoint ``rows`` and collect size statistics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, *_size_aggregates(rows)))
    return checkpointed_df, SizeStats(**observation.get)


def checkpoint_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, F.count("*").alias("rows")))
    return checkpointed_df, observation.get["rows"]


def should_broadcast(stats: SizeStats, rows: DataFrame) -> bool:
    """Return whether a table with these ``stats`` should be broadcast when joined to ``rows``.

    Tables within ``spark.sql.autoBroadcastJoinThreshold`` are broadcast. Unless that setting
    disables broadcasts, so are tables up to ``MAX_BROADCAST_BYTES`` if broadcasting moves less
    data than shuffling ``rows``.
    """
    spark = rows.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    if threshold < 0 or stats.bytes <= threshold:
        return threshold >= 0
    return stats.bytes <= min(
        MAX_BROADCAST_BYTES, estimate_input_bytes(rows) // get_core_count(spark)
    )


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the partition count for expensive work on ``rows`` from the input size.

    The count is at least one per core. Beyond that, it exceeds the session's shuffle partitions
    only to keep tasks within ``MAX_TASK_BYTES``.
    """
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    target_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        input_bytes // TARGET_TASK_BYTES,
    )
    return max(
        get_core_count(spark),
        target_tasks,
        input_bytes // MAX_TASK_BYTES if input_bytes < _UNKNOWN_BYTES else 0,
    )


def estimate_bucket_count(rows: DataFrame, growth_factor: int, stored: int = 0) -> int:
    """Estimate the bucket count for a table up to ``growth_factor`` times the input size of ``rows``.

    The existing bucket count, ``stored``, is kept as long as it is more than half the estimate.
    """
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table_bytes = (
        input_bytes * growth_factor
        if input_bytes < _UNKNOWN_BYTES
        else shuffle_partitions * TARGET_TASK_BYTES
    )
    num_buckets = max(
        estimate_task_count(rows),
        min(shuffle_partitions, table_bytes // TARGET_TASK_BYTES),
        table_bytes // TARGET_BUCKET_BYTES,
    )
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    return stored if 2 * stored > num_buckets else num_buckets


def repartition_by_key(
    rows: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Repartition by a unique key once, so that later aggregations on that key avoid a shuffle."""
    return rows.repartition(tasks or estimate_task_count(rows), *keys)


def rebalance_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input evenly across all cores before expensive per-row work.

    An input read in a single wave of tasks is bottlenecked by its largest file or row group, and
    is cheap to shuffle. A larger input balances out over many tasks and is returned unchanged.
    """
    num_cores = get_core_count(rows.sparkSession)
    return (
        rows.repartition(num_cores)
        if estimate_input_bytes(rows) < 4 * TARGET_TASK_BYTES * num_cores
        else rows
    )


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the session can run concurrently."""
    return spark.sparkContext.defaultParallelism


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source files and checkpoints of ``rows`` without a scan."""

    def get_leaf_bytes(leaf) -> int:
        # A checkpoint inherits the size estimate of its original plan, which can be far off.
        if (
            leaf.nodeName() == "LogicalRDD"
            and leaf.rdd().getCheckpointFile().isDefined()
        ):
            return folders.get_dir_size(
                rows.sparkSession, leaf.rdd().getCheckpointFile().get()
            )
        return int(leaf.stats().sizeInBytes())

    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(get_leaf_bytes(leaves.apply(i)) for i in range(leaves.size()))


def _size_aggregates(rows: DataFrame) -> list[Column]:
    fixed_bytes = f"{8 + 8 * len(rows.schema)}L"
    row_bytes = " + ".join(
        [
            fixed_bytes,
            *(f"coalesce({_variable_length_bytes_sql(f)}, 0)" for f in rows.schema),
        ]
    )
    return [
        F.expr("count(*) AS rows"),
        F.expr(f"coalesce(sum({row_bytes}), 0) AS bytes"),
    ]


def _variable_length_bytes_sql(field: StructField) -> str:
    """Return a SQL expression for the bytes a field uses beyond its fixed 8-byte slot in the row."""
    quoted_name = backticked(field.name)
    match field.dataType:
        case StringType() | BinaryType():
            return f"octet_length({quoted_name})"
        case ArrayType(elementType=NumericType()):
            return f"8L * array_size({quoted_name})"
        case ArrayType() | StructType() | MapType() | VariantType():
            return f"octet_length(to_json({quoted_name}))"
    return "0"

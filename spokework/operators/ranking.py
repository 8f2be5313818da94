"""Top-k, running totals and percentiles that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokework.functions.times import hour_start
from spokework.operators.lookup import LookupTable
from spokework.plans.sizing import estimate_task_count
from spokework.plans.workspace import checkpoint


def rank_report(report_df: DataFrame, *order_by: Column) -> DataFrame:
    """Add a 1-based ``rank`` to an aggregated report and sort by it."""
    return report_df.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order_by))
    ).orderBy("rank")


def top_k(df: DataFrame, k: int, *order_by: Column) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    return rank_report(df.orderBy(*order_by).limit(k), *order_by)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], k: int, *order_by: Column
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle, so a hot group does not
    cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def prune_counters(counts_df: DataFrame, count_col: str, k: int) -> DataFrame:
    """Keep at most ``k`` counters, decrementing each by the largest evicted count.

    This is the merge step of a Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012).
    However often it is applied to running counts, no count is underestimated by more than the
    grand total divided by ``k + 1``.
    """
    top_df = top_k(counts_df, k + 1, F.desc(count_col))
    decrement = F.max(F.when(F.col("rank") > k, F.col(count_col)).otherwise(0)).over(
        Window.partitionBy()
    )
    return (
        top_df.withColumn(count_col, F.col(count_col) - decrement)
        .where(F.col(count_col) > 0)
        .drop("rank")
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Column,
    block: Column,
    group_cols: Sequence[str] = (),
    *,
    descending: bool = False,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group as ``output_col``.

    ``block`` is a coarser form of ``order_by``, such as the date of a timestamp. It must be
    non-decreasing in ``order_by``, and neither it nor the group columns may be null. Blocks are
    summed in parallel, and only the per-block totals are accumulated sequentially.
    """
    direction = F.desc if descending else F.asc
    block_keys = [*group_cols, "_block"]
    blocked_df = df.withColumn("_block", block)
    offset_window = Window.partitionBy(*group_cols).orderBy(direction("_block"))
    offsets_df = (
        blocked_df.groupBy(*block_keys)
        .agg(F.sum(value).alias("_total"))
        .select(
            *block_keys,
            (F.sum("_total").over(offset_window) - F.col("_total")).alias("_offset"),
        )
    )
    block_cumsum = F.sum(value).over(
        Window.partitionBy(*block_keys).orderBy(direction(order_by))
    )
    running_total = (F.col("_offset") + block_cumsum).alias(output_col)
    return blocked_df.join(offsets_df, block_keys).select(*df.columns, running_total)


def with_recency_rank(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``recency``: 1 plus the number of rows with a later ``time_col``; null for null times."""
    df = checkpoint(df)
    tie_counts_df = df.groupBy(time_col).agg(F.count("*").alias("ties"))
    cumulative_df = with_running_total(
        tie_counts_df,
        "reached",
        F.col("ties"),
        F.col(time_col),
        hour_start(F.col(time_col)),
        descending=True,
    )
    recency = F.col("reached") - F.col("ties") + 1
    return LookupTable(
        cumulative_df.select(time_col, recency.alias("recency")), [time_col]
    ).attach(df)


def with_row_numbers(
    df: DataFrame, key_cols: Sequence[str], global_num_col: str, group_num_col: str
) -> DataFrame:
    """Add 1-based row numbers along a unique, non-null key: globally and per first key column.

    The result is sorted by the key. Rows are range-partitioned into similarly sized partitions
    regardless of group size, and each task numbers its own partition from an offset.
    """
    group_col = key_cols[0]
    sorted_df = df.repartitionByRange(
        estimate_task_count(df), *key_cols
    ).sortWithinPartitions(*key_cols)
    # Range boundaries come from sampling, so checkpoint to fix them before the data is read twice.
    id_cols = {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    sorted_df = checkpoint(sorted_df.withColumns(id_cols))

    def build_offsets(output_col: str, *partition_cols: str) -> LookupTable:
        counts_df = sorted_df.groupBy(*partition_cols, "_range").agg(
            F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
        )
        cumulative_rows = F.sum("_rows").over(
            Window.partitionBy(*partition_cols).orderBy("_range")
        )
        offset = (cumulative_rows - F.col("_last_id")).alias(output_col)
        return LookupTable(
            counts_df.select(*partition_cols, "_range", offset),
            [*partition_cols, "_range"],
        )

    joined_df = build_offsets(global_num_col).attach(
        build_offsets(group_num_col, group_col).attach(sorted_df)
    )
    row_numbers = [
        (F.col("_id") + F.col(name)).alias(name)
        for name in (global_num_col, group_num_col)
    ]
    return joined_df.select(*df.columns, *row_numbers).orderBy(global_num_col)


def weighted_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    weight: Column,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute exact percentiles of an ``int`` column per group, weighting each row by ``weight``.

    Returns the group, its ``total_weight`` and one column per entry in ``quantiles``. The rows are
    aggregated into a histogram, whose 32-bit values fall into at most 65,536 blocks of 65,536.
    """
    histogram_df = checkpoint(
        df.groupBy(group_col, value_col).agg(F.sum(weight).alias("_weight"))
    )
    totals_df = histogram_df.groupBy(group_col).agg(
        F.sum("_weight").alias("total_weight")
    )
    cumulative_df = with_running_total(
        histogram_df,
        "_reached",
        F.col("_weight"),
        F.col(value_col),
        F.shiftright(value_col, 16),
        [group_col],
    )
    percentile_exprs = [
        F.min(
            F.when(
                F.col("_reached") >= quantile * F.col("total_weight"), F.col(value_col)
            )
        ).alias(name)
        for name, quantile in quantiles.items()
    ]
    return (
        cumulative_df.join(totals_df, group_col)
        .groupBy(group_col, "total_weight")
        .agg(*percentile_exprs)
    )

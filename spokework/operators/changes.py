"""Compute table snapshots and diffs from change data capture (CDC) feeds and signed rows.

A change feed has a row key, ``version``, ``op`` (``I``, ``U`` or ``D``) and the row's values after
the change. A row's current state is its change with the highest version, and the row is live unless
that change is a delete. Changes may arrive out of order and may be duplicated.

Signed rows have a ``weight``: the number of copies of the row inserted or, if negative, deleted.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokework.operators.lookup import LookupTable
from spokework.operators.ranking import top_k_per_group


def is_live() -> Column:
    """Return a predicate that is true for changes other than deletes."""
    return F.col("op") != "D"


def get_latest_changes(changes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, including deletes."""
    return top_k_per_group(changes, key_columns, 1, F.desc("version")).drop("rank")


def live_rows(changes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the current snapshot: the latest change for each key, excluding deleted rows."""
    return get_latest_changes(changes, key_columns).where(is_live())


def apply_edits(
    base_df: DataFrame, edits: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Merge stored edits, at most one per key, with a base table and add each row's ``origin``."""
    unchanged_df = LookupTable(
        edits.select(*key_columns), key_columns, stored=True
    ).attach(base_df, "left_anti", unique=True)
    upserts_df = edits.where(is_live()).select(
        *base_df.columns, F.lit("edit").alias("origin")
    )
    return upserts_df.unionByName(unchanged_df.withColumn("origin", F.lit("base")))


def build_compensating_changes(
    changes: DataFrame,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
    should_revert: Column,
) -> DataFrame:
    """Return the minimal changes (key, ``op``, values) to undo those matching ``should_revert``."""
    target, current = F.col("before"), F.col("after")
    op = F.when(target.isNull(), "D").when(current.isNull(), "I").otherwise("U")
    return _changed_states(changes, key_columns, value_columns, should_revert).select(
        *key_columns, op.alias("op"), "before.*"
    )


def compute_row_deltas(changes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each ``version``'s changes to the key and value columns as signed rows.

    Changes are deduplicated first, which bounds the history of each key by the number of
    versions.
    """
    value_columns = [
        name for name in changes.columns if name not in (*key_columns, "version", "op")
    ]
    after = F.when(is_live(), F.struct(*key_columns, *value_columns))
    before = F.lag(after).over(Window.partitionBy(*key_columns).orderBy("version"))
    states = changes.distinct().select(
        "version", before.alias("before"), after.alias("after")
    )
    return _to_signed_rows(states.where(_has_changed()), "version")


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return signed rows that turn ``old_df`` into ``new_df``. Needs no key; allows duplicates."""
    return sum_signed_counts(
        "weight",
        old_df.withColumn("weight", F.lit(-1)),
        new_df.withColumn("weight", F.lit(1)),
    )


def sum_signed_counts(count_column: str, *dfs: DataFrame) -> DataFrame:
    """Union the inputs, sum ``count_column`` grouped by all other columns, and drop zero totals."""
    union_df = reduce(DataFrame.unionByName, dfs)
    grouped = union_df.groupBy(
        *(name for name in union_df.columns if name != count_column)
    )
    return grouped.agg(F.sum(count_column).alias(count_column)).where(
        F.col(count_column) != 0
    )


def _changed_states(
    changes: DataFrame,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
    is_new: Column,
) -> DataFrame:
    """Return each key's values ``before`` and ``after`` the new changes, where they differ.

    A side is null if the row is not live at that point.
    """
    state = F.when(is_live(), F.struct(*value_columns))
    states = changes.groupBy(*key_columns).agg(
        F.max_by(state, F.when(~is_new, F.col("version"))).alias("before"),
        F.max_by(state, "version").alias("after"),
    )
    return states.where(_has_changed())


def _has_changed() -> Column:
    return ~F.col("before").eqNullSafe(F.col("after"))


def _to_signed_rows(states: DataFrame, *extra_columns: str) -> DataFrame:
    unpivoted_df = states.select(
        *extra_columns, F.expr("stack(2, before, -1, after, 1) AS (state, weight)")
    )
    return unpivoted_df.where(F.col("state").isNotNull()).select(
        *extra_columns, "state.*", "weight"
    )

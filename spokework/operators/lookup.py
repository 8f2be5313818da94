"""Lookup table joins that handle skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType, StringType, TimestampNTZType

from spokework.plans import sizing

# Hot keys are split into salt buckets this many times smaller than the average task's row count.
_PIECES_PER_TASK = 8

# Number of most frequent keys checked for skew. Any other key has under 0.1% of the rows.
_MAX_HOT_KEYS = 1_000

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Column types hashed into the salt. Floats are excluded because a sum can change when recomputed.
_HASHED_TYPES = (IntegralType, StringType, BinaryType, TimestampNTZType)


class LookupTable:
    """A table with few rows per key, materialized and measured once for reuse across joins.

    If its measured size allows, it is broadcast and the large side is not shuffled. Otherwise both
    sides are shuffled, and hot keys are salted to spread their rows across tasks. Spark's own join
    selection relies on size estimates, which are far too low after an ``explode``, and AQE skew
    join handling does not apply when one side of the join is an aggregate.
    """

    def __init__(
        self, table: DataFrame, on: Sequence[str], *, stored: bool = False
    ) -> None:
        """Set ``stored`` if ``table`` is a plain file scan, which needs no checkpoint."""
        self.on = list(on)
        if stored:
            self.table = table
            self.size = sizing.measure(table)
        else:
            self.table, self.size = sizing.checkpoint_with_stats(table)

    def attach(
        self, df: DataFrame, how: str = "left", *, unique: bool = False
    ) -> DataFrame:
        """Join the lookup table to ``df``, returning the same rows as ``df.join(table, on, how)``.

        Set ``unique`` if the join key is unique in ``df``, to skip hot key detection.
        """
        if how not in _JOIN_TYPES:
            raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
        if sizing.should_broadcast(self.size, df):
            return df.join(F.broadcast(self.table), self.on, how)
        if unique:
            return df.join(self.table.hint("merge"), self.on, how)
        return self._salted_join(df, how)

    def attach_shuffled(self, df: DataFrame) -> DataFrame:
        """Inner join without broadcasting, for a lookup table that grows with the input."""
        return self._salted_join(df, "inner")

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        num_salts = self._salts_per_key(df)
        # The salt depends on a row's values and partition but not on row order, so a retried task
        # assigns the same salts, and duplicate rows are still spread across tasks.
        hash_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, _HASHED_TYPES)
        ]
        salted_df = df.withColumn(
            "_salt", F.pmod(F.hash(F.spark_partition_id(), *hash_cols), num_salts)
        )
        replicated_df = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self.on, "_salt"], how
        ).drop("_salt")

    def _salts_per_key(self, df: DataFrame) -> Column:
        """Return the number of salt buckets for each key, proportional to its share of the rows."""
        key_hash = F.xxhash64(*self.on)
        counts_df = df.select(key_hash.alias("key")).rollup("key").count()
        top_counts = dict(
            counts_df.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS + 1).collect()
        )
        total_rows = top_counts.pop(None, 1)
        num_buckets = _PIECES_PER_TASK * sizing.estimate_task_count(df)
        hot_keys = {
            k: n
            for k, count in top_counts.items()
            if (n := count * num_buckets // total_rows) > 1
        }
        if not hot_keys:
            return F.lit(1)
        salts_by_key = F.expr(
            f"map({', '.join(f'{k}L, {n}' for k, n in hot_keys.items())})"
        )
        return F.coalesce(salts_by_key[key_hash], F.lit(1))


def compute_per_distinct_value(
    df: DataFrame,
    input_cols: Sequence[str],
    key_col: str,
    compute: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run an expensive computation once per distinct ``input_cols`` value and join the results back.

    ``compute`` receives the distinct values, with their SHA-256 in ``key_col`` and their row count
    in ``copies``. It returns zero or a few rows per value, which must include ``key_col``.
    """
    keyed_df = df.withColumn(
        key_col, F.unhex(F.sha2(F.to_json(F.struct(*input_cols)), 256))
    )
    results_df = compute(
        keyed_df.groupBy(key_col, *input_cols).agg(F.count("*").alias("copies"))
    )
    return LookupTable(results_df, [key_col]).attach(keyed_df, "inner").drop(key_col)

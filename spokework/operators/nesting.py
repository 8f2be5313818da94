"""Explode an array into one row per item, then aggregate the items back into their parent rows.

Between the two steps the items can be joined to lookup tables. The parent row's non-key columns are
kept on its first item only, which avoids both duplicating them per item and recovering them with a
second scan and a join. If the input is partitioned by the row key, neither step shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.functions.quoting import backticked


def explode_items(
    rows: DataFrame,
    key: Sequence[str],
    items: Column,
    item_col: str,
    **shared_cols: Column,
) -> DataFrame:
    """Explode ``items`` into ``item_col``, with each item's position in ``<item_col>_no``.

    A row without items yields one null item. ``shared_cols`` are computed from the parent row and
    copied to all of its items.
    """
    # Exploding a plain column stays in whole-stage codegen, which avoids copying the row per item.
    with_items_df = rows.withColumns(shared_cols).withColumn("_items", items)
    exploded_df = with_items_df.selectExpr(
        "*", f"posexplode_outer(_items) AS ({item_col}_no, {item_col})"
    )
    parent_exprs = [
        f"if({_first_item_predicate(item_col)}, {c}, NULL) AS {c}"
        for c in _non_key_columns(rows, key)
    ]
    return exploded_df.selectExpr(
        *key, *parent_exprs, *shared_cols, f"{item_col}_no", item_col
    )


def is_first_item(item_col: str) -> Column:
    """Return whether an item holds its parent row's columns. Filters must keep these items."""
    return F.expr(_first_item_predicate(item_col))


def aggregate_items(
    items_df: DataFrame, rows: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Rebuild the ``rows`` that were exploded into ``items_df``, adding per-row ``aggregates``."""
    # Each list collects at most one value. `first` would copy a long string again for every item.
    parent_exprs = [
        F.expr(f"get(collect_list({c}), 0) AS {c}") for c in _non_key_columns(rows, key)
    ]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        items_df.groupBy(*key)
        .agg(*parent_exprs, *agg_exprs)
        .select(*rows.columns, *aggregates)
    )


def _first_item_predicate(item_col: str) -> str:
    return f"coalesce({item_col}_no, 0) = 0"


def _non_key_columns(rows: DataFrame, key: Sequence[str]) -> list[str]:
    return [backticked(name) for name in rows.columns if name not in key]

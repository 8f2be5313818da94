"""Keyed tables maintained from a change feed: replicas and branches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import changes as feeds
from spokework.operators.lookup import LookupTable
from spokework.sources.snapshots import SnapshotStore


class Replica:
    """A merge-on-read table whose merges are idempotent and order-independent.

    Rewriting a large table for each small batch would cause heavy write amplification. The replica
    is therefore a base table plus a table of pending changes, which is compacted into the base once
    it reaches ``compaction_ratio`` of the base row count. Both retain deletes as tombstones, so a
    late-arriving older change cannot resurrect a row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        compaction_ratio: float = 0.1,
    ) -> None:
        self._key = list(key)
        self._fold_share = compaction_ratio
        self._base = SnapshotStore(spark, f"{folder}/base")
        self._pending = SnapshotStore(spark, f"{folder}/pending")

    def merge(self, changes_df: DataFrame) -> None:
        """Apply inserts, updates and deletes, ignoring changes older than a row's version."""
        snapshot_number = (
            max(self._base.latest_number(), self._pending.latest_number()) + 1
        )
        if self._has_pending():
            changes_df = changes_df.unionByName(self._pending.read())
        target_store = self._base
        if self._base.exists():
            base_df = self._base.read()
            if changes_df.count() < self._fold_share * base_df.count():
                target_store = self._pending
            else:
                changes_df = changes_df.unionByName(base_df)
        target_store.write(
            feeds.get_latest_changes(changes_df, self._key), snapshot_number
        )

    def read(self) -> DataFrame:
        """Return the live rows, each with the version that last wrote it."""
        state_df = self._base.read()
        if self._has_pending():
            pending_df = self._pending.read()
            pending_keys = LookupTable(
                pending_df.select(*self._key), self._key, stored=True
            )
            candidates_df = pending_df.unionByName(
                pending_keys.attach(state_df, "left_semi", unique=True)
            )
            latest_df = feeds.get_latest_changes(candidates_df, self._key)
            state_df = latest_df.unionByName(
                pending_keys.attach(state_df, "left_anti", unique=True)
            )
        return state_df.where(feeds.is_live()).drop("op")

    def _has_pending(self) -> bool:
        return self._pending.latest_number() > self._base.latest_number()


class Branch:
    """A writable overlay on a keyed base table that stores only its own edits."""

    def __init__(self, base_df: DataFrame, folder: str, key: Sequence[str]) -> None:
        self._base = base_df
        self._key = list(key)
        self._edits = SnapshotStore(base_df.sparkSession, folder)

    def edit(self, changes_df: DataFrame) -> None:
        """Apply changes to the branch. An edit overrides the base row regardless of version."""
        edits_df = changes_df.select(
            "version", "op", *self._base.drop("version").columns
        )
        if self._edits.exists():
            edits_df = edits_df.unionByName(self._edits.read())
        self._edits.write(feeds.get_latest_changes(edits_df, self._key))

    def read(self) -> DataFrame:
        """Return the branch's rows, with ``origin`` set to ``base`` or ``edit``."""
        if not self._edits.exists():
            return self._base.selectExpr("*", "'base' AS origin")
        return feeds.apply_edits(self._base, self._edits.read(), self._key)

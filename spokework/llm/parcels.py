"""Shuffle records that are too small and numerous to be Spark rows, such as one record per word.

All records in a batch that share a route are packed into a single row of arrays (a parcel), so
each record adds little more than its own bytes to the shuffle. With more buckets than ``fanout``,
packed rows would hold only a record or two, so records reach their bucket through several shuffle
stages, each of which chooses among at most ``fanout`` routes.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from spokework.llm.ragged import from_lists, run_offsets, to_lists
from spokework.plans.sizing import get_core_count, estimate_input_bytes

Records = Mapping[str, np.ndarray]

# Input text bytes per bucket. A task holds one bucket (about a million records) at a time.
_BUCKET_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Exchange:
    """Shuffles records by their ``bucket`` field, an integer less than ``buckets``."""

    buckets: int
    fanout: int = 4096

    @classmethod
    def for_words_of(cls, docs: DataFrame) -> Self:
        """Create an exchange sized for one record per word of the stored documents ``docs``."""
        return cls(
            max(
                get_core_count(docs.sparkSession),
                estimate_input_bytes(docs) // _BUCKET_BYTES,
            )
        )

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a bucket using its upper 32 bits."""
        return ((hashes >> 32) * np.uint64(self.buckets) >> 32).astype(np.int32)

    def send(self, records: Records) -> pa.RecordBatch:
        """Pack records into rows with a ``route int`` column and one array column per field."""
        salt = int(records["bucket"].sum(dtype=np.int64))
        return _pack_records(records, self._spans()[0], salt)

    def receive(
        self,
        packed_df: DataFrame,
        process_bucket: Callable[[Records], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle the packed rows and apply ``process_bucket`` to each bucket's records."""
        shuffle_partitions = int(
            packed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

        def group_by_route(df: DataFrame) -> GroupedData:
            # Routes are equally sized, so round-robin assignment balances better than hashing.
            return df.repartitionById(
                min(self.buckets, shuffle_partitions), "route"
            ).groupBy("route")

        for span in self._spans()[1:]:
            packed_df = group_by_route(packed_df).applyInArrow(
                _make_forwarder(span), packed_df.schema
            )
        return group_by_route(packed_df).applyInArrow(
            lambda group: process_bucket(_unpack_records(group)), schema
        )

    def _spans(self) -> list[int]:
        """Return, per stage, the width of the bucket range holding a record's route and bucket."""
        spans = [1]
        while spans[0] * self.fanout < self.buckets:
            spans.insert(0, spans[0] * self.fanout)
        return spans


def concat_records(*parts: Records) -> Records:
    """Concatenate sets of records that have the same fields."""
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _make_forwarder(span: int) -> Callable[[pa.Table], pa.Table]:
    def forward(group):
        return pa.table(
            _pack_records(_unpack_records(group), span, group["route"][0].as_py())
        )

    return forward


def _pack_records(records: Records, span: int, salt: int) -> pa.RecordBatch:
    routes = records["bucket"] // span * span + salt % span
    # Break ties by position so adjacent records stay together and their equal fields compress well.
    order = np.sort(routes.astype(np.int64) << 32 | np.arange(len(routes))) & 0xFFFFFFFF
    offsets = run_offsets(routes[order])
    fields = {
        name: to_lists(values[order], offsets) for name, values in records.items()
    }
    return pa.record_batch({"route": routes[order[offsets[:-1]]], **fields})


def _unpack_records(group: pa.Table) -> Records:
    return {
        name: from_lists(group[name])[0]
        for name in group.column_names
        if name != "route"
    }

"""An exact similarity bound that prunes documents which only share a template.

Sketches cannot distinguish pages that are 80% boilerplate from near-duplicates, and comparing them
all pairwise would take quadratic time. However, a shingle exclusive to one component cannot be in
any cross-component intersection, and counting such shingles takes linear time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.llm import ragged
from spokework.llm.bottom_k import JaccardSimilarity
from spokework.llm.parcels import Exchange, Records
from spokework.llm.scratch import Materializer, repartition_small_input

_SHUFFLE_SCHEMA = (
    "route int, bucket array<int>, key array<long>, doc_id array<long>, "
    "component_id array<long>, is_common array<boolean>"
)

# Maximum number of documents for which a batch emits a shingle. More frequent shingles are emitted
# once and flagged as common, which loosens the bound but keeps it valid.
_SMALL_GROUP_SIZE = 8


def prune_unlinkable_members(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    materialize: Materializer,
) -> DataFrame:
    """Drop neighbourhood members that provably cannot link to another component in it.

    Pruning is conservative, so some unlinkable members may remain.
    """
    member_docs = materialize(
        members.select("doc_id", "component_id").distinct().join(texts, "doc_id")
    )
    with_counts = members.join(
        _count_exclusive_shingles(member_docs, similarity), "doc_id", "left"
    )

    percent = similarity.percent
    size = F.col("n_shingles")
    max_overlap = size - F.coalesce("exclusive", F.lit(0))
    # A link requires (100 + percent) * intersection >= percent * (sum of the sizes), so the
    # surpluses of the two documents must sum to at least 0.
    surplus = ((100 + percent) * max_overlap - 2 * percent * size).alias("surplus")
    candidates = materialize(
        with_counts.where(100 * max_overlap >= percent * size).select(
            *members.columns, surplus
        )
    )
    max_surplus = materialize(
        candidates.groupBy("leader").agg(F.max("surplus").alias("most"))
    )
    return (
        candidates.join(max_surplus, "leader")
        .where("surplus + most >= 0")
        .select(*members.columns)
    )


def _count_exclusive_shingles(
    docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return a lower bound per ``doc_id`` on the number of shingles exclusive to its component."""
    exchange = Exchange.for_words_of(docs)

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.slice_text_batches(batches):
            shingles, offsets = similarity.shingle_sets(batch["text"])
            order = np.argsort(shingles)
            doc_counts = np.diff(ragged.run_offsets(shingles[order]))
            is_common = np.repeat(doc_counts > _SMALL_GROUP_SIZE, doc_counts)
            should_emit = ~is_common | (ragged.concat_ranges(0, doc_counts) == 0)
            keys = shingles[order[should_emit]]
            rows = ragged.parent_indices(np.diff(offsets))[order[should_emit]]
            yield exchange.send(
                {
                    "bucket": exchange.bucket_of(keys.view(np.uint64)),
                    "key": keys,
                    "doc_id": batch["doc_id"].to_numpy()[rows],
                    "component_id": batch["component_id"].to_numpy()[rows],
                    "is_common": is_common[should_emit],
                }
            )

    packed_records = repartition_small_input(docs).mapInArrow(
        emit_shingles, _SHUFFLE_SCHEMA
    )
    counts = exchange.receive(
        packed_records, _count_exclusive, "doc_id long, exclusive long"
    )
    return counts.groupBy("doc_id").agg(F.sum("exclusive").alias("exclusive"))


def _count_exclusive(records: Records) -> pa.Table:
    order = np.argsort(records["key"])
    offsets = ragged.run_offsets(records["key"][order])
    components = records["component_id"][order]
    doc_counts = np.diff(offsets)
    is_shared = records["is_common"][order] | (
        components != components[offsets[:-1]].repeat(doc_counts)
    )
    is_exclusive = np.repeat(ragged.segment_sums(is_shared, offsets) == 0, doc_counts)
    ids, counts = np.unique(records["doc_id"][order[is_exclusive]], return_counts=True)
    return pa.table({"doc_id": ids, "exclusive": counts})

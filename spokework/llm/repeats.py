"""Substring deduplication with fixed-block anchors.

Every document is split into non-overlapping blocks of half the minimum duplicate length, so a
duplicate always contains a whole block of the earliest document it appears in.

1. *Index and probe.* The blocks form the index, and every block-sized sliding window probes it. A
   hit is a window that equals a block of an earlier document.
2. *Extend.* Hits and their matching blocks are extended left and right into every window of the
   minimum duplicate length. An extension is a duplicate if an earlier document has the same one.
   Since extensions are compared by fingerprint, a hit is checked against all its blocks at once,
   and a passage shared by millions of documents generates no candidate pairs.
3. *Merge.* Overlapping duplicate extensions are merged into maximal spans, which are removed.

Only the first step shuffles data for every word, about five bytes each. In both exchanges, a batch
resolves duplicates among its own documents and emits each key once, which avoids hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokework.functions.quoting import backticked
from spokework.llm import ragged
from spokework.llm.parcels import Exchange, Records, concat_records
from spokework.llm.scratch import (
    select_id_and_text,
    scratch,
    ensure_materialized,
    repartition_small_input,
    stored,
)
from spokework.llm.words import TokenizedTexts, hash_combine, window_hashes

# Record kinds: an index entry, an index lookup, or a match already resolved within its batch.
_REFERENCE, _PROBE, _KNOWN = range(3)

_ROUTING_SCHEMA = "route int, bucket array<int>, doc_id array<long>"
_PROBE_SCHEMA = f"{_ROUTING_SCHEMA}, key array<int>, kind array<tinyint>"
_EXTENSION_SCHEMA = (
    f"{_ROUTING_SCHEMA}, key array<long>, check array<long>, kind array<tinyint>"
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>, text string"
)


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 50, exchange: Exchange | None = None
) -> DataFrame:
    """Remove every span of ``min_words`` or more words that also occurs in a lower ``doc_id``.

    Words are compared exactly, by 128-bit fingerprint, ignoring the whitespace between them, and
    always against the original input. Each row is returned with its other columns and:

    - ``text``: the remaining text with its original whitespace, except that whitespace following
      a removed span is also removed;
    - ``n_words`` and ``n_removed``: the original and removed word counts;
    - ``removed_spans``: the maximal removed spans as zero-based word indices, end exclusive.

    These replace input columns of the same names. Null, empty and short texts are unchanged, as
    are duplicates within one document or among rows with the same id. Rows with a null id are
    neither modified nor matched against. Text length is limited only by task memory.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    docs = ensure_materialized(docs)
    steps = _DedupSteps(min_words, exchange or Exchange.for_words_of(docs))
    texts = repartition_small_input(
        select_id_and_text(docs).where(F.col("doc_id").isNotNull())
    )

    with scratch(docs.sparkSession) as materialize:
        probes = texts.mapInArrow(steps.probe, _PROBE_SCHEMA)
        hits = materialize(steps.answers(probes, "int", tell_references=True))
        # Sort so that a retried task produces the same batches.
        anchored = texts.join(hits.hint("merge"), "doc_id").sortWithinPartitions(
            "doc_id"
        )
        extensions = anchored.mapInArrow(steps.extend, _EXTENSION_SCHEMA)
        duplicates = stored(steps.answers(extensions, "long", tell_references=False))

    other_cols = docs.drop(
        "doc_id", "text", "n_words", "n_removed", "removed_spans"
    ).columns
    passthrough = F.struct(
        F.lit(0).alias("doc_id"), *map(backticked, other_cols)
    ).alias("others")
    packed = repartition_small_input(
        docs.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string"), passthrough
        )
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA).add(packed.schema["others"])
    # Force a sort-merge join: key lists can compress so well that their file size is misleading.
    deduped = packed.join(duplicates.hint("merge"), "doc_id", "left").mapInArrow(
        steps.cut, schema
    )
    unpacked = [F.col("others").getField(name).alias(name) for name in other_cols]
    return deduped.select(
        "doc_id", "text", *unpacked, "n_words", "n_removed", "removed_spans"
    )


@dataclass(frozen=True)
class _DedupSteps:
    """The stages of substring deduplication, applied to batches of documents."""

    window: int
    exchange: Exchange

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def answers(
        self, packed_records: DataFrame, key_type: str, *, tell_references: bool
    ) -> DataFrame:
        """Return the matched ``keys`` for each document that has a match."""

        def match_bucket(records: Records) -> pa.Table:
            matched = _match(records, tell_references)
            buckets = self.exchange.bucket_of(hash_combine(matched["doc_id"], 1))
            return pa.table(self.exchange.send({"bucket": buckets, **matched}))

        array_type = f"array<{key_type}>"
        matches = self.exchange.receive(
            packed_records, match_bucket, f"{_ROUTING_SCHEMA}, key {array_type}"
        )
        return self.exchange.receive(
            matches, _group_keys_by_document, f"doc_id long, keys {array_type}"
        )

    def probe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit blocks as index entries and sliding windows as probes."""
        for batch in ragged.slice_text_batches(batches):
            words = TokenizedTexts(batch["text"])
            hashes = window_hashes(words.hashes(), self.block)
            ids = batch["doc_id"].to_numpy()[words.rows]
            blocks = _HashGroups(
                words.window_starts(self.block, self.block), ids, hashes
            )
            windows = _HashGroups(words.window_starts(self.block), ids, hashes)
            yield self._parcels(
                hashes,
                {"doc_id": ids, "key": hashes.astype(np.int32)},
                references=blocks.one_of_each(blocks.earliest),
                probes=windows.one_of_each(windows.latest),
                known=windows.where(windows.earliest < windows.latest),
            )

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit the fingerprint of each extension of a hit or a matched block."""
        for batch in ragged.slice_text_batches(batches):
            words = TokenizedTexts(batch["text"])
            word_hashes = words.hashes()
            block_keys = window_hashes(word_hashes, self.block).astype(np.int32)
            anchors = _find_matching_windows(
                words, self.block, block_keys, batch["keys"]
            )
            is_candidate = _coverage_mask(
                np.maximum(anchors - self.block + 1, 0), anchors + 1, words
            )
            starts = words.window_starts(self.window)

            key = window_hashes(word_hashes, self.window)
            check = window_hashes(hash_combine(word_hashes, 1), self.window)
            ids = batch["doc_id"].to_numpy()[words.rows]
            extensions = _HashGroups(starts[is_candidate[starts]], ids, key, check)
            yield self._parcels(
                check,
                {
                    "doc_id": ids,
                    "key": key.view(np.int64),
                    "check": check.view(np.int64),
                },
                references=extensions.one_of_each(extensions.earliest),
                probes=starts[:0],
                known=extensions.where(extensions.ids > extensions.earliest),
            )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge duplicate extensions into maximal spans and remove them from the texts."""
        for batch in ragged.slice_text_batches(batches):
            words = TokenizedTexts(batch["text"])
            keys = window_hashes(words.hashes(), self.window).view(np.int64)
            starts = _find_matching_windows(words, self.window, keys, batch["keys"])
            removed = np.flatnonzero(
                _coverage_mask(starts, starts + self.window, words)
            )
            span_offsets = ragged.run_offsets(
                removed - np.arange(len(removed)), words.rows[removed]
            )
            first = removed[span_offsets[:-1]]
            last = removed[span_offsets[1:] - 1]
            rows = words.rows[first]
            bounds = [first - words.offsets[rows], last + 1 - words.offsets[rows]]
            row_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
            remaining_text = _remove_word_spans(words, first, last).cast(
                batch["text"].type
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "n_removed": np.diff(span_offsets[row_offsets]),
                    "removed_spans": ragged.to_lists(spans, row_offsets),
                    "text": pc.if_else(batch["text"].is_valid(), remaining_text, None),
                    "others": batch["others"],
                }
            )

    def _parcels(
        self,
        hashes: np.ndarray,
        fields: Records,
        references: np.ndarray,
        probes: np.ndarray,
        known: np.ndarray,
    ) -> pa.RecordBatch:
        """Pack the records at the given positions for the shuffle.

        References and probes are partitioned by hash, and known matches by document.
        """

        def build_records(
            kind: int, positions: np.ndarray, partition_hashes: np.ndarray
        ) -> Records:
            return {
                "bucket": self.exchange.bucket_of(partition_hashes),
                **{name: values[positions] for name, values in fields.items()},
                "kind": np.full(len(positions), kind, np.int8),
            }

        return self.exchange.send(
            concat_records(
                build_records(_REFERENCE, references, hashes[references]),
                build_records(_PROBE, probes, hashes[probes]),
                build_records(_KNOWN, known, hash_combine(fields["doc_id"][known], 1)),
            )
        )


class _HashGroups:
    """Word positions grouped by hash, with the minimum and maximum document id of each group."""

    def __init__(
        self, positions: np.ndarray, ids: np.ndarray, *hashes: np.ndarray
    ) -> None:
        self.positions = positions[np.argsort(hashes[0][positions])]
        self.ids = ids[self.positions]
        offsets = ragged.run_offsets(*(column[self.positions] for column in hashes))
        self.starts = offsets[:-1]
        self.earliest = np.repeat(
            np.minimum.reduceat(self.ids, self.starts), np.diff(offsets)
        )
        self.latest = np.repeat(
            np.maximum.reduceat(self.ids, self.starts), np.diff(offsets)
        )

    def where(self, condition: np.ndarray) -> np.ndarray:
        return np.sort(self.positions[condition])

    def one_of_each(self, ids: np.ndarray) -> np.ndarray:
        """Return one position per group, taken from the document given by ``ids``."""
        candidates = np.where(self.ids == ids, self.positions, -1)
        return np.sort(np.maximum.reduceat(candidates, self.starts))


def _match(records: Records, tell_references: bool) -> Records:
    """Return ``doc_id`` and ``key`` for the records in a bucket that match an earlier reference.

    With ``tell_references``, also include the references matched by a later document.
    """
    order = np.argsort(records["key"])
    ids = records["doc_id"][order]
    kinds = records["kind"][order]
    keys = [records[name][order] for name in ("key", "check") if name in records]
    offsets = ragged.run_offsets(*keys)
    starts, sizes = offsets[:-1], np.diff(offsets)

    is_reference = kinds == _REFERENCE
    earliest = np.minimum.reduceat(
        np.where(is_reference, ids, np.iinfo(np.int64).max), starts
    )
    matched = (kinds == _KNOWN) | (ids > np.repeat(earliest, sizes))
    if tell_references:
        matched |= is_reference & (
            ids < np.repeat(np.maximum.reduceat(ids, starts), sizes)
        )
    return {"doc_id": ids[matched], "key": keys[0][matched]}


def _group_keys_by_document(records: Records) -> pa.Table:
    order = np.argsort(records["doc_id"])
    ids = records["doc_id"][order]
    offsets = ragged.run_offsets(ids)
    keys = ragged.to_lists(records["key"][order], offsets)
    return pa.table({"doc_id": ids[offsets[:-1]], "keys": keys})


def _find_matching_windows(
    words: TokenizedTexts, width: int, keys: np.ndarray, key_lists: pa.Array
) -> np.ndarray:
    """Return the start positions of the windows whose key is in their document's key list."""
    flat_keys, offsets = ragged.from_lists(key_lists)
    sizes = np.diff(offsets)
    window_counts = np.maximum(words.counts - width + 1, 0)
    starts = ragged.concat_ranges(
        words.offsets[:-1], np.where(sizes > 0, window_counts, 0)
    )
    target_hashes = np.sort(hash_combine(ragged.parent_indices(sizes), flat_keys))
    return starts[
        ragged.isin_sorted(
            hash_combine(words.rows[starts], keys[starts]), target_hashes
        )
    ]


def _coverage_mask(
    starts: np.ndarray, ends: np.ndarray, words: TokenizedTexts
) -> np.ndarray:
    """Return a boolean mask of the words covered by any ``[start, end)`` range."""
    size = len(words.starts) + 1
    return (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        > 0
    )


def _remove_word_spans(
    words: TokenizedTexts, first: np.ndarray, last: np.ndarray
) -> pa.Array:
    """Return the texts with each span of words from ``first`` to ``last`` (inclusive) removed."""
    text_ends = words.byte_offsets[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[last + 1]
    span_ends = np.minimum(next_word_starts, text_ends[words.rows[last]])
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = False
    keep_mask[
        ragged.concat_ranges(words.starts[first], span_ends - words.starts[first])
    ] = False
    offsets = ragged.counts_to_offsets(
        ragged.segment_sums(keep_mask, words.byte_offsets)
    )
    buffers = pa.py_buffer(offsets), pa.py_buffer(words.data[keep_mask])
    return pa.LargeStringArray.from_buffers(len(text_ends), *buffers)

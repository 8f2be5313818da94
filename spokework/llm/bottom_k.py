"""Shingling, bottom-k MinHash sketches and task-local Jaccard similarity comparisons."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokework.llm import ragged
from spokework.llm.words import TokenizedTexts, hash_combine

SKETCH_SCHEMA = "doc_id long, n_shingles long, sum long, check long, sketch array<long>"

# Padding for sketches with fewer than k values. Sorts after every hash.
_MISSING_HASH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` %.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words, or all the words of a shorter
    text. Shingles are represented by a single 64-bit hash throughout, and a text's sketch is its
    ``k`` smallest hashes. Sketches are only used to prune candidate pairs, with enough tolerance to
    keep the false negative probability of a matching pair below ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    k: int = 128
    miss_rate: float = 1e-9

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.k) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words and k must be positive, and percent from 1 to 100"
            )

    @property
    def slack(self) -> int:
        """The maximum number of hashes in a pair's union sketch that may occur in only one text.

        The union sketch is a uniform sample of the union, so the Chernoff bound applies.
        """
        max_distance = 1 - self.percent / 100
        if not max_distance:
            return 0
        for mismatches in range(math.ceil(max_distance * self.k), self.k):
            mismatch_rate = mismatches / self.k
            match_rate = 1 - mismatches / self.k
            kl_divergence = mismatch_rate * math.log(
                mismatch_rate / max_distance
            ) + match_rate * math.log(match_rate / (1 - max_distance))
            if math.exp(-self.k * kl_divergence) <= self.miss_rate:
                return mismatches - 1
        return self.k

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text, as values and offsets."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        starts = ragged.concat_ranges(words.offsets[:-1], counts)
        ends = np.repeat(words.offsets[1:], counts)
        hashes = word_hashes[starts]
        for shift in range(1, self.shingle_words):
            next_hashes = word_hashes.take(starts + shift, mode="clip")
            hashes = hash_combine(hashes, next_hashes * (starts + shift < ends))

        values = hashes.view(np.int64)
        offsets = ragged.counts_to_offsets(counts)
        for start, end in zip(offsets, offsets[1:]):
            values[start:end].sort()
        distinct_indices = ragged.run_offsets(values, ends)[:-1]
        return values[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield document sketches with ``SKETCH_SCHEMA``.

        ``sum`` and ``check`` fingerprint the full shingle set.
        """
        for batch in ragged.slice_text_batches(batches):
            values, offsets = self.shingle_sets(batch["text"])
            sketch_sizes = np.minimum(np.diff(offsets), self.k)
            min_hashes = values[ragged.concat_ranges(offsets[:-1], sketch_sizes)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "sum": ragged.segment_sums(values, offsets),
                    "check": ragged.segment_sums(
                        hash_combine(values, 1).view(np.int64), offsets
                    ),
                    "sketch": ragged.to_lists(
                        min_hashes, ragged.counts_to_offsets(sketch_sizes)
                    ),
                }
            )

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep documents with a candidate match in their tile, and drop the ``sketch`` column."""
        for table in ragged.rebatch_by_key(batches, "tile"):
            values, offsets = ragged.from_lists(table["sketch"])
            tiles = self._tiles(table, np.split(values, offsets[1:-1]))
            has_candidate = np.concatenate([tile.partnered() for tile in tiles])
            yield from table.drop_columns("sketch").filter(has_candidate).to_batches()

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidates on full shingle sets and yield each tile's component-merging edges."""
        for table in ragged.rebatch_by_key(batches, "tile"):
            hash_sets: list[np.ndarray] = []
            for batch in ragged.slice_text_batches(table.to_batches()):
                values, offsets = self.shingle_sets(batch["text"])
                hash_sets += np.split(values, offsets[1:-1])
            edges = np.concatenate(
                [tile.links() for tile in self._tiles(table, hash_sets)], axis=1
            )
            yield pa.record_batch({"doc_id": edges[0], "component_id": edges[1]})

    def _tiles(self, table: pa.Table, hash_sets: list[np.ndarray]) -> Iterator["_Tile"]:
        columns = [
            table[name].to_numpy() for name in ("n_shingles", "component_id", "side")
        ]
        offsets = ragged.run_offsets(table["tile"].to_numpy())
        for start, end in zip(offsets, offsets[1:]):
            yield _Tile(
                self, hash_sets[start:end], *(column[start:end] for column in columns)
            )


class _Tile:
    """A block of at most a few hundred documents to compare pairwise.

    Only pairs that differ in both side and component are compared. ``sets`` holds at least each
    document's sketch; ``links`` requires the full shingle sets.
    """

    def __init__(
        self,
        similarity: JaccardSimilarity,
        sets: list[np.ndarray],
        sizes: np.ndarray,
        component: np.ndarray,
        side: np.ndarray,
    ) -> None:
        self.k = similarity.k
        self.percent = similarity.percent
        self.slack = similarity.slack
        self.sets = sets
        self.sizes = sizes
        self.component = component
        self.side = side
        self.sketches = np.full((len(sets), self.k), _MISSING_HASH)
        for sketch, values in zip(self.sketches, sets):
            sketch[: len(values)] = values[: self.k]

    def partnered(self) -> np.ndarray:
        has_candidate = np.zeros(len(self.sets), bool)
        for index in range(len(self.sets) - 1):
            candidates = self._estimated_partners(
                index, ~(has_candidate & has_candidate[index])
            )
            has_candidate[candidates] = True
            has_candidate[index] |= len(candidates) > 0
        return has_candidate

    def links(self) -> np.ndarray:
        """Return a two-row array: the IDs of merged components, and the new minimum ID of each."""
        original_ids, self.component = self.component, self.component.copy()
        for index in range(len(self.sets) - 1):
            if len(candidates := self._estimated_partners(index, True)):
                merged_ids = self.component[
                    [index, *candidates[self._is_linked(index, candidates)]]
                ]
                self.component[
                    ragged.isin_sorted(self.component, np.sort(merged_ids))
                ] = merged_ids.min()
        return np.stack([original_ids, self.component])[
            :, original_ids != self.component
        ]

    def _estimated_partners(self, index: int, mask: np.ndarray | bool) -> np.ndarray:
        """Return the indices after ``index`` that pass the set size and union sketch filters."""
        size = self.sizes[index]
        passes_size_filter = 100 * np.minimum(
            self.sizes, size
        ) >= self.percent * np.maximum(self.sizes, size)
        is_eligible = (self.side != self.side[index]) & (
            self.component != self.component[index]
        )
        candidates = (
            index
            + 1
            + np.flatnonzero((passes_size_filter & is_eligible & mask)[index + 1 :])
        )
        if not len(candidates):
            return candidates

        sketch = self.sketches[index]
        candidate_sketches = self.sketches[candidates]
        positions = np.searchsorted(sketch, candidate_sketches)
        is_shared = (sketch.take(positions, mode="clip") == candidate_sketches) & (
            candidate_sketches != _MISSING_HASH
        )
        shared_cumsum = np.cumsum(is_shared, axis=1)
        union_ranks = np.arange(self.k) + positions - (shared_cumsum - is_shared)
        combined_sizes = min(size, self.k) + np.minimum(self.sizes[candidates], self.k)
        union_sizes = np.minimum(combined_sizes - shared_cumsum[:, -1], self.k)
        mismatches = union_sizes - (is_shared & (union_ranks < self.k)).sum(axis=1)
        # Upper bound on the full sets' symmetric difference; tighter than the slack for small sets.
        max_mismatches = (
            (size + self.sizes[candidates])
            * (100 - self.percent)
            // (100 + self.percent)
        )
        return candidates[mismatches <= np.minimum(max_mismatches, self.slack)]

    def _is_linked(self, index: int, candidates: np.ndarray) -> np.ndarray:
        candidate_sets = [self.sets[candidate] for candidate in candidates]
        sizes = np.array([len(values) for values in candidate_sets])
        is_shared = ragged.isin_sorted(np.concatenate(candidate_sets), self.sets[index])
        intersection_sizes = ragged.segment_sums(
            is_shared, ragged.counts_to_offsets(sizes)
        )
        union_sizes = len(self.sets[index]) + sizes - intersection_sizes
        return (intersection_sizes > 0) & (
            100 * intersection_sizes >= self.percent * union_sizes
        )

"""Score one tile of chunks by shared terms, pruning chunks that cannot reach the top k.

Implements MaxScore (Turtle and Flood, "Query Evaluation: Strategies and Optimizations", 1995). A
few seed chunks set a score threshold. Query terms whose combined upper bounds fall below it are
non-essential: they add no candidates, and their long posting lists are only probed for existing
candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokework.operators.nearest import Scores, cumcount_sorted

# Pruning tolerance, well above both a bound's rounding error and the ranking precision.
_MARGIN = 1e-7

# Number of query terms, taken by highest upper bound, whose top chunks seed the threshold.
_LEADING_TERMS = 4


def shared_term_scores(
    questions: pa.Table, chunks: pa.Table, k: int
) -> Iterator[Scores]:
    """For each question, yield the scores of a candidate set that includes its top ``k`` chunks.

    The ``worth`` column holds each query term's weight: its score contribution per occurrence in a
    chunk, before dividing by the chunk's norm.
    """
    encoded_terms = pc.list_flatten(
        questions["term"].combine_chunks()
    ).dictionary_encode()
    split_points = pc.list_value_length(questions["term"]).to_numpy().cumsum()[:-1]
    query_term_ids = np.split(
        encoded_terms.indices.to_numpy().astype(np.int64), split_points
    )
    query_weights = np.split(
        pc.list_flatten(questions["worth"]).to_numpy(), split_points
    )
    index = _InvertedIndex(chunks, encoded_terms.dictionary, k)
    for row, (term_ids, weights) in enumerate(zip(query_term_ids, query_weights)):
        if (is_indexed := index.highest[term_ids] > 0).any():
            candidates, scores = index.contenders(
                term_ids[is_indexed], weights[is_indexed]
            )
            yield np.array([row]), candidates, scores[None]


class _InvertedIndex:
    """An inverted index of a tile's chunks for the query terms, sorted by term and then chunk."""

    def __init__(self, chunks: pa.Table, vocabulary: pa.Array, k: int) -> None:
        chunk_terms = chunks["term"].combine_chunks()
        term_ids = (
            pc.index_in(pc.list_flatten(chunk_terms), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        order = np.flatnonzero(term_ids >= 0)
        order = order[term_ids[order].argsort(kind="stable")]
        terms = term_ids[order].astype(np.int64)
        counts = pc.list_flatten(chunks["term_count"]).to_numpy()[order]

        self.k, self.width = k, len(chunks)
        self.holders = pc.list_parent_indices(chunk_terms).to_numpy()[order]
        self.shares = counts / chunks["norm"].to_numpy()[self.holders]
        self.keys = terms * self.width + self.holders
        self.bounds = terms.searchsorted(np.arange(len(vocabulary) + 1))
        self.highest = np.zeros(len(vocabulary))
        np.maximum.at(self.highest, terms, self.shares)
        ranks = cumcount_sorted(terms)
        impact_order = np.lexsort([-self.shares, terms])
        self.leaders = np.full((len(vocabulary), min(k, self.width)), -1)
        self.leaders[terms[ranks < k], ranks[ranks < k]] = self.holders[
            impact_order[ranks < k]
        ]

    def contenders(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a question's top-k candidate chunks, sorted by index, and their scores."""
        upper_bounds = weights * self.highest[terms]
        order = upper_bounds.argsort(kind="stable")
        terms = terms[order]
        weights = weights[order]
        upper_bounds = upper_bounds[order]

        seed_chunks = np.unique(self.leaders[terms[-_LEADING_TERMS:]])
        seed_scores = np.sort(
            self._scores(terms, weights, seed_chunks[seed_chunks >= 0])
        )
        threshold = (
            seed_scores[-self.k] - _MARGIN if len(seed_scores) >= self.k else 0.0
        )
        num_nonessential = upper_bounds.cumsum().searchsorted(threshold)

        starts = self.bounds[terms[num_nonessential:]]
        ends = self.bounds[terms[num_nonessential:] + 1]
        posting_indices = np.concatenate(list(map(np.arange, starts, ends)))
        chunks, inverse = np.unique(self.holders[posting_indices], return_inverse=True)
        scores = np.bincount(
            inverse,
            np.repeat(weights[num_nonessential:], ends - starts)
            * self.shares[posting_indices],
        )
        while num_nonessential:
            is_candidate = scores + upper_bounds[:num_nonessential].sum() >= threshold
            chunks = chunks[is_candidate]
            upper_half = slice(num_nonessential // 2, num_nonessential)
            partial_scores = self._scores(
                terms[upper_half], weights[upper_half], chunks
            )
            scores = scores[is_candidate] + partial_scores
            num_nonessential = num_nonessential // 2
            threshold = max(threshold, np.partition(scores, -self.k)[-self.k] - _MARGIN)
        return chunks, scores

    def _scores(
        self, terms: np.ndarray, weights: np.ndarray, chunks: np.ndarray
    ) -> np.ndarray:
        """Return the total score contribution of ``terms`` to each of ``chunks``."""
        lookup_keys = terms[:, None] * self.width + chunks
        positions = np.minimum(self.keys.searchsorted(lookup_keys), len(self.keys) - 1)
        return weights @ np.where(
            self.keys[positions] == lookup_keys, self.shares[positions], 0.0
        )

"""Tests for the array helpers used by the text operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spokework.llm import ragged
from spokework.llm.words import TokenizedTexts, window_hashes
from tests.llm import brute_force

_TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\x00é𠮷  \n\t", max_size=40), max_size=6
)


@settings(max_examples=300, deadline=None, database=None)
@given(_TEXTS_STRATEGY, st.integers(1, 7))
def test_window_hashes_are_equal_iff_ngrams_are_equal(texts, width):
    tokenized = TokenizedTexts(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [brute_force.words(text) for text in texts]
    actual = [
        bytes(tokenized.data[start:end]).decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert actual == sum(expected, [])
    assert tokenized.counts.tolist() == list(map(len, expected))

    ngrams = [ngram for words in expected for ngram in brute_force.ngrams(words, width)]
    hashes = window_hashes(tokenized.hashes(), width)[
        tokenized.window_starts(width)
    ].tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_segment_sums_returns_zero_for_empty_segments():
    offsets = np.array([0, 0, 2, 2, 3, 3])
    assert ragged.segment_sums(np.array([1, 2, 3]), offsets).tolist() == [0, 3, 0, 3, 0]


def test_slice_text_batches_preserves_rows_without_splitting_texts():
    batch = pa.record_batch({"text": ["aaa", None, "b" * 50, "c", "d"]})
    slices = [
        chunk["text"].to_pylist()
        for chunk in ragged.slice_text_batches([batch, batch[:0]], 10)
    ]
    assert slices == [["aaa", None, "b" * 50], ["c", "d"]]


def test_rebatch_by_key_merges_groups_that_span_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3, 3], [3])
    ]
    groups = [
        table["key"].to_pylist() for table in ragged.rebatch_by_key(batches, "key")
    ]
    assert groups == [[1], [2, 2, 2, 2], [3, 3, 3]]

"""NumPy helpers for ragged arrays: variable-length lists stored as a flat array plus offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes per batch slice. The arrays derived from a slice are roughly twenty times as large.
SLICE_BYTES = 2 * 1024 * 1024


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans, modulo 2**64. Empty lists sum to 0."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=np.int64
    )
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return whether each value occurs in ``sorted_values``, using binary search."""
    if not len(sorted_values):
        return np.zeros(values.shape, bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary column in which each row holds the raw bytes of one list."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list column, treating null lists as empty."""
    counts = pc.list_value_length(column).fill_null(0).to_numpy()
    return np.asarray(pc.list_flatten(column)), counts_to_offsets(counts)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` bytes of ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        boundaries = run_offsets(counts_to_offsets(lengths)[:-1] // slice_bytes)
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that all rows for a key end up in the same table."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if last_run_start := run_offsets(batch[key].to_numpy())[-2]:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_run_start)])
            pending = []
        pending.append(batch.slice(last_run_start))
    if pending:
        yield pa.Table.from_batches(pending)

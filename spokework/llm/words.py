"""Vectorized word splitting and hashing for text columns, without a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokework.llm.ragged import counts_to_offsets, parent_indices, concat_ranges

# Default word separators: space and the ASCII control characters from tab to carriage return.
WHITESPACE = b" \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of integers element-wise."""
    first = first.astype(np.uint64, copy=False)
    return mix64(first * _GAMMA + np.asarray(second).astype(np.uint64, copy=False))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each full sliding window of ``width`` consecutive hashes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hash_combine(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


class TokenizedTexts:
    """A batch of texts split into words, indexed across the batch. A null text has no words.

    ``data`` holds the UTF-8 bytes, with a space after each text, and ``byte_offsets`` holds the
    start of each text. Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``rows[i]``.
    Text ``r`` has ``counts[r]`` words, starting at word ``offsets[r]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE) -> None:
        text_bytes = texts.cast(pa.binary()).fill_null(b"")
        space_terminated = pc.binary_join_element_wise(text_bytes, b"", b" ")
        self.byte_offsets = counts_to_offsets(
            pc.binary_length(space_terminated).to_numpy()
        )
        self.data = np.frombuffer(
            space_terminated.buffers()[2], np.uint8, self.byte_offsets[-1]
        )
        boundaries = np.flatnonzero(
            np.diff(byte_lookup_table(separators)[self.data], prepend=True)
        )
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)
        self.rows = parent_indices(self.counts)

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = 8 * concat_ranges(0, chunk_counts)
        remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
        chunks = self.read(
            np.repeat(self.starts, chunk_counts) + chunk_offsets, remaining
        )
        return np.add.reduceat(
            hash_combine(mix64(chunks), remaining), counts_to_offsets(chunk_counts)[:-1]
        )

    def window_starts(self, width: int, step: int = 1) -> np.ndarray:
        """Return the start indices of ``width``-word windows in each text, ``step`` words apart."""
        window_counts = np.maximum((self.counts - width) // step + 1, 0)
        return np.repeat(self.offsets[:-1], window_counts) + step * concat_ranges(
            0, window_counts
        )

"""Vectorized byte-level BPE tokenization of text columns, using a published token rank file."""

import base64
import os
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from spokework.llm import ragged

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Bytes of text per call. Larger slices have more repeated words, which are encoded only once.
SLICE_BYTES = 4 * 1024 * 1024

# The pre-tokenization pattern used by the published byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Cannot occur within a piece: pieces split between an ASCII letter and an ASCII non-letter.
_PIECE_SEPARATOR = "a\x01"
_MAX_PIECE_BYTES = 8192


@dataclass
class Tokenizer:
    """Encodes texts as token ids. The id after the last rank is the end-of-text token.

    No input string is treated as a special token, and decoding is lossless. The ids match the
    published encoding, except that a run of over 8 KiB without a word break is encoded in chunks
    to keep the running time linear.
    """

    ranks: dict[bytes, int] = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Read a ``.tiktoken`` file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def end_of_text(self) -> int:
        return len(self.ranks)

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids plus an end-of-text token, as flat values and offsets.

        Null text is treated as empty.
        """
        tokens, starts, lengths, piece_offsets = self._encode_pieces(texts)
        offsets = ragged.counts_to_offsets(ragged.segment_sums(lengths, piece_offsets))
        with_eot = np.insert(
            tokens[ragged.concat_ranges(starts, lengths)], offsets[1:], self.end_of_text
        )
        return with_eot, offsets + np.arange(len(offsets))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens that ``encode`` produces for each text."""
        _, _, lengths, piece_offsets = self._encode_pieces(texts)
        return ragged.segment_sums(lengths, piece_offsets) + 1

    def decode(self, tokens: np.ndarray) -> bytes:
        """Decode token ids to UTF-8 bytes, skipping end-of-text tokens."""
        return self._encoding.decode_bytes(tokens[tokens != self.end_of_text].tolist())

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        special_tokens = {_PIECE_SEPARATOR: self.end_of_text}
        return tiktoken.Encoding(
            "pieces",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the token ids of the distinct pieces, each piece's start and length in those ids,
        and each text's offset into the pieces."""
        raw = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b""
        )
        text_offsets = ragged.counts_to_offsets(pc.binary_length(raw).to_numpy())
        data = np.frombuffer(raw.buffers()[2], np.uint8, text_offsets[-1])
        boundaries = _piece_offsets(data, text_offsets)
        pieces = ragged.to_binary(data, boundaries).dictionary_encode()

        distinct_pieces = ragged.to_lists(
            pieces.dictionary, [0, len(pieces.dictionary)]
        )
        joined = pc.binary_join(distinct_pieces, _PIECE_SEPARATOR.encode())[0].as_py()
        text = joined.decode(errors="replace") + _PIECE_SEPARATOR
        tokens = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            self.dtype
        )
        ends = np.flatnonzero(tokens == self.end_of_text)
        lengths = np.diff(ends, prepend=-1) - 1
        indices = pieces.indices.to_numpy()
        return (
            tokens,
            (ends - lengths)[indices],
            lengths[indices],
            np.searchsorted(boundaries, text_offsets),
        )


def _piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where ``SPLIT_PATTERN`` always splits, regardless of context."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Printable ASCII, or the lead byte of U+00C0 to U+07FF, a range that contains no whitespace.
    is_visible = (data - np.uint8(0x21) < 0x5E) | (data - np.uint8(0xC3) < 0x1D)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_word_start = (data[:-1] == ord(" ")) & is_visible[1:]
    is_word_start[text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1] = (
        False
    )
    is_boundary[: len(is_word_start)] |= is_word_start
    is_boundary[text_offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    oversized = np.flatnonzero(np.diff(boundaries) > _MAX_PIECE_BYTES)
    for start, end in zip(boundaries[oversized], boundaries[oversized + 1]):
        char_starts = start + np.flatnonzero(data[start:end] & 0xC0 != 0x80)
        is_boundary[char_starts[:: _MAX_PIECE_BYTES // 4]] = True
    return np.flatnonzero(is_boundary) if len(oversized) else boundaries

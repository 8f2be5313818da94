"""Text splitters for a single page. Each split depends on the previous one, so they use Python."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

Span = tuple[int, int]

# Python treats the four ASCII separator control characters as whitespace; Unicode does not.
_WHITESPACE = r"[^\S\x1c-\x1f]"
_TRIMMED_TEXT = re.compile(r"(?s)[\S\x1c-\x1f](?:.*[\S\x1c-\x1f])?")

# Paragraph, line and word separators, ordered from coarsest to finest.
_SEPARATOR_PATTERNS = [
    re.compile(p)
    for p in (r"\n\n", r"\n\r\n", rf"\n{_WHITESPACE}*\n", r"\n", r" ", _WHITESPACE)
]
_HEADING = re.compile(r"(?m)^#{1,6} ")
_REST_OF_WORD = re.compile(r"(?:(?<=[!-~])[!-~]+(?=\s))?\s*")


@dataclass(frozen=True)
class Splitter(ABC):
    """Splits text into spans of at most ``size`` characters that overlap by at most ``overlap``."""

    size: int = 300
    overlap: int = 30

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"overlap must be from 0 to below {self.size}, not {self.overlap}"
            )

    @abstractmethod
    def spans(self, text: str) -> Iterator[Span]:
        """Yield the ``(start, end)`` offsets of each chunk, in order."""


@dataclass(frozen=True)
class SeparatorSplitter(Splitter):
    """Splits after the last occurrence of the highest-priority separator in each chunk's window.

    ``separators`` are tried in order. If none matches, the chunk is split at ``size`` characters.
    Adjacent chunks overlap by exactly ``overlap`` characters.
    """

    separators: tuple[str, ...] = ("\n\n", "\n", " ")

    def spans(self, text: str) -> Iterator[Span]:
        start = 0
        while len(text) - start > self.size:
            end = start + self.size
            for separator in self.separators:
                search_start = max(0, start + self.overlap + 1 - len(separator))
                if (separator_pos := text.rfind(separator, search_start, end)) >= 0:
                    end = separator_pos + len(separator)
                    break
            yield start, end
            start = end - self.overlap
        yield start, len(text)


@dataclass(frozen=True)
class MarkdownSplitter(Splitter):
    """Splits before headings, falling back to blank lines, line breaks and spaces, in that order.

    A paragraph, line or word of at most ``size - overlap`` characters is never split. A longer
    word, such as unspaced Japanese text, is split when the chunk reaches ``size`` characters, and
    the next chunk then uses the full overlap.
    """

    def spans(self, text: str) -> Iterator[Span]:
        segments = (
            list(self._pieces(text, 0, len(text), 0)) if len(text) > self.size else []
        )
        if not segments:
            yield 0, min(len(text), self.size)
            return
        # The overlap runs from `start` to `overlap_end`, which falls in `segments[first_idx]`.
        first_idx = 0
        start = overlap_end = segments[0][0]
        while segments[-1][1] - start > self.size:
            max_end = start + self.size
            overflow_idx = next(
                i for i in range(first_idx, len(segments)) if segments[i][1] > max_end
            )
            # Only consider split points that leave the chunk at least one-third full.
            min_end = overlap_end + (self.size - self.overlap) // 3
            candidates = [
                i
                for i in range(first_idx + 1, overflow_idx + 1)
                if segments[i - 1][1] >= min_end
            ]
            first_idx = max(
                candidates,
                key=lambda i: (_score_split_point(text, segments, i), i),
                default=overflow_idx,
            )
            seg_start, seg_end = segments[first_idx]
            if (
                not candidates
                and seg_start < max_end
                and seg_end - seg_start > self.size - self.overlap
            ):
                yield start, max_end
                start = max_end - self.overlap
                overlap_end = max_end
            else:
                yield start, segments[first_idx - 1][1]
                overlap_start = max(seg_start - self.overlap, start + 1)
                start = _REST_OF_WORD.match(text, overlap_start, seg_start).end()
                overlap_end = seg_start
        yield start, segments[-1][1]

    def _pieces(self, text: str, start: int, end: int, level: int) -> Iterator[Span]:
        """Yield spans of the largest paragraphs, lines or words that fit, and oversized words."""
        if not (trimmed := _TRIMMED_TEXT.search(text, start, end)):
            return
        start, end = trimmed.span()
        if end - start <= self.size - self.overlap or level == len(_SEPARATOR_PATTERNS):
            yield start, end
            return
        for separator in _SEPARATOR_PATTERNS[level].finditer(text, start, end):
            yield from self._pieces(text, start, separator.start(), level + 1)
            start = separator.end()
        yield from self._pieces(text, start, end, level + 1)


def _score_split_point(text: str, segments: list[Span], index: int) -> tuple[bool, int]:
    """Score a split before a segment: first by whether a heading follows, then by newline count."""
    gap_start = segments[index - 1][1]
    gap_end = segments[index][0]
    return bool(_HEADING.match(text, gap_end)), min(
        2, text.count("\n", gap_start, gap_end)
    )

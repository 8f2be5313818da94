"""Brute-force reference implementations of the text operators."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(tokens: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def compute_base_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, code points in words, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(ngrams(tokens, 5))
    repeated_starts = [
        start
        for start, ngram in enumerate(ngrams(tokens, 5))
        if ngram_counts[ngram] > 1
    ]
    repeated_positions = {start + i for start in repeated_starts for i in range(5)}
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_repeated_ngrams(
    texts: dict[int, str | None], n: int
) -> dict[int, list[str]]:
    """Return each document's words after removing n-grams that occur in a lower-ID document."""
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        doc_ngrams = ngrams(tokens, n)
        removed_positions = {
            start + i
            for start, ngram in enumerate(doc_ngrams)
            if ngram in seen
            for i in range(n)
        }
        remaining_words[doc_id] = [
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        ]
        seen.update(doc_ngrams)
    return remaining_words


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_ASCII_LOWERCASE_MAP))
    return set(ngrams(tokens, min(shingle_size, len(tokens)))) if tokens else set()


def find_connected_components(ids, edges) -> dict[int, int]:
    parent = {doc_id: doc_id for doc_id in ids}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {doc_id: find_root(doc_id) for doc_id in ids}


def near_groups(
    texts: dict[int, str | None], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    """Return (doc ID, shingle count, component ID, kept), comparing all pairs sharing a shingle."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    sizes = {doc_id: len(doc_shingles) for doc_id, doc_shingles in shingle_sets.items()}
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_percent * (sizes[a] + sizes[b] - n)
    ]
    component_ids = find_connected_components(texts, edges)
    return [
        (doc_id, sizes[doc_id], component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id in texts
    ]

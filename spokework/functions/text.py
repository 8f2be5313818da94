"""Text expressions for Japanese and English: whitespace, tokenization and prompt templates."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode ranges of the Japanese scripts, and sentence-ending punctuation.
KANJI = r"\u4E00-\u9FFF"
KATAKANA = r"\u30A1-\u30FC"
KANA = r"\u3041-\u30FF"
SENTENCE_TERMINATORS = "。！？.!?"

_WHITESPACE = r"\p{IsWhite_Space}"

# Literal escape sequences that stored text may contain, and their replacements, applied in order.
_ESCAPE_SEQUENCES = {r"\r\n": "\n", r"\n": "\n", r"\t": "\t"}


def has_text(text: Column) -> Column:
    """Return whether ``text`` contains anything other than Unicode whitespace; false for null."""
    return text.isNotNull() & text.rlike(f"[^{_WHITESPACE}]")


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of ``text``; empty for null, so comparisons are null-safe."""
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))


def remove_whitespace(text: Column) -> Column:
    """Remove all Unicode whitespace from ``text``."""
    return F.regexp_replace(text, f"{_WHITESPACE}+", "")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. All other characters, including full-width letters, are unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sentences(text: Column) -> Column:
    """Split ``text`` into trimmed, non-empty sentences at terminators and newlines."""
    word = f"[^{SENTENCE_TERMINATORS}{_WHITESPACE}]++"
    separator = rf"[{_WHITESPACE}&&[^\n]]*+"
    terminator = f"[{SENTENCE_TERMINATORS}]"
    return _extract_matches(
        text,
        f"({word}(?:{separator}{word})*+(?:{separator}{terminator})?|{terminator})",
    )


def english_words(text: Column) -> Column:
    """Extract runs of ASCII letters as lowercase words."""
    return _extract_matches(ascii_lower(text), "([a-z]+)")


def keyword_candidates(text: Column) -> Column:
    """Extract runs of two or more kanji, katakana or ASCII letters.

    These approximate the nouns in unsegmented Japanese text.
    """
    return _extract_matches(
        ascii_lower(text), f"([{KANJI}]{{2,}}|[{KATAKANA}]{{2,}}|[a-z]{{2,}})"
    )


def search_terms(text: Column) -> Column:
    """Tokenize ``text`` into lowercase ASCII alphanumeric words and Japanese character bigrams."""
    words = F.transform(_extract_matches(text, "([A-Za-z0-9]+)"), ascii_lower)
    return F.concat(words, japanese_ngrams(text, 2))


def japanese_ngrams(text: Column, length: int) -> Column:
    """Extract all overlapping n-grams of ``length`` Japanese characters."""
    return _extract_matches(text, f"(?=([{KANA}{KANJI}]{{{length}}}))")


def format_prompt(template: str, *values: Column) -> Column:
    """Fill a template's ``{0}``, ``{1}``, ... placeholders; null if any referenced value is null.

    Values are not scanned for placeholders, so they can safely contain braces.
    """
    parts = []
    for index, token in enumerate(re.split(r"\{(\d+)\}", template)):
        if index % 2 == 0:
            parts.append(F.lit(token))
        elif int(token) < len(values):
            parts.append(values[int(token)].cast("string"))
        else:
            raise ValueError(
                f"the template uses slot {token}, but has {len(values)} values"
            )
    return F.concat(*parts)


def display_text(value: Column) -> Column:
    """Cast a value to string and unescape newlines and tabs; empty for null."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    for escaped, unescaped in _ESCAPE_SEQUENCES.items():
        text = F.replace(text, F.lit(escaped), F.lit(unescaped))
    return text


def markdown_line_breaks(text: Column) -> Column:
    """Insert two spaces before every newline so that Markdown renders a hard line break."""
    return F.replace(text, F.lit("\n"), F.lit("  \n"))


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 1)

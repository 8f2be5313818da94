"""Column expressions for text metrics. Null text is treated as an empty string."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokework.functions.arrays import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(_null_to_empty(text), F.lit(WORD_PATTERN), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return F.trim(
        F.regexp_replace(_null_to_empty(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


def count_characters(text: Column, char_class: str) -> Column:
    """Count the code points that match a regex character class, given without its brackets."""
    return F.length(
        F.regexp_replace(_null_to_empty(text), f"[^{char_class}]++", "")
    ).cast("long")


def non_blank_lines(text: Column) -> Column:
    """Split text on line feeds and keep the lines that contain a word."""
    return F.filter(
        F.split(_null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )


def repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by an n-gram of ``width`` words that occurs more than once.

    N-gram hashes provide a fast path for the common case of no duplicates. Otherwise the n-grams
    themselves are sorted so that duplicates are adjacent. Neither path takes quadratic time.
    """
    starts = F.sequence(F.lit(0), F.size(words) - width)

    def ngram_at(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(width)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["run"].isin(
                *(F.get(sorted_ngrams, index + offset)["run"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        gaps = F.transform(
            positions,
            lambda pos, i: F.least(F.get(positions, i + 1) - pos, F.lit(width)),
        )
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda acc, gap: acc + gap)

    hashes = F.transform(starts, lambda start: F.xxhash64(*ngram_at(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("run"), start.alias("start")
        ),
    )
    return (
        F.when(F.size(words) <= width, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(words) - width, 0)
        .otherwise(
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))

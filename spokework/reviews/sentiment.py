"""Lexicon-based overall and per-aspect sentiment for translated reviews, with negation handling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokework.functions.text import ascii_lower, english_words
from spokework.operators.lookup import LookupTable
from spokework.operators.nesting import is_first_item, aggregate_items, explode_items
from spokework.reviews.topics import ASPECTS, REVIEW_KEY


class SentimentScorer:
    """Scores reviews by whole-word matches on ``sentiment``, ``negator`` and ``aspect`` terms."""

    def __init__(
        self, review_terms: DataFrame, aspects: Mapping[str, str] = ASPECTS
    ) -> None:
        self._prefixes = list(aspects.values())
        kind, topic = F.col("kind"), F.col("topic")
        relevant_terms = review_terms.where(kind.isin("sentiment", "negator", "aspect"))
        lexicon = relevant_terms.groupBy(ascii_lower(F.col("term")).alias("word")).agg(
            F.max(F.when(kind == "sentiment", F.col("weight"))).alias("value"),
            F.bool_or(kind == "negator").alias("is_negator"),
            *(
                F.bool_or((kind == "aspect") & topic.eqNullSafe(aspect)).alias(
                    f"is_{prefix}"
                )
                for aspect, prefix in aspects.items()
            ),
        )
        self._words = LookupTable(lexicon, ["word"])

    def score(
        self, translated: DataFrame, key: Sequence[str] = REVIEW_KEY
    ) -> DataFrame:
        """Add sentiment columns computed from ``sentences_en``; all are null where it is null.

        ``sentiment_score`` is the mean weight of the ``scored_words``, or 0 if there are none. A
        weight's sign is flipped after a negator. For each aspect, ``<prefix>_mentions`` counts the
        sentences that mention it, and ``<prefix>_sentiment`` summarizes their individual scores.
        """
        sentence_scores = aggregate_items(
            self._cues(translated, key),
            translated,
            [*key, "sentence_no"],
            in_text=F.sum("in_text"),
            in_sentence=F.sum("in_sentence"),
            valued=F.count("value"),
            **{f"is_{prefix}": F.bool_or(f"is_{prefix}") for prefix in self._prefixes},
        )
        mean_score = F.try_divide(F.sum("in_text"), F.sum("valued"))
        aggregations = {
            "sentiment_score": F.coalesce(mean_score, F.lit(0.0)),
            "scored_words": F.sum("valued").cast("int"),
        }
        for prefix in self._prefixes:
            aggregations[f"{prefix}_mentions"] = F.count_if(f"is_{prefix}").cast("int")
            aggregations[f"{prefix}_sentiment"] = _aspect_sentiment_label(prefix)
        has_sentences = F.col("sentences_en").isNotNull()
        return aggregate_items(
            sentence_scores, translated, key, **aggregations
        ).withColumns(
            {name: F.when(has_sentences, F.col(name)) for name in aggregations}
        )

    def _cues(self, translated: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return each review's lexicon matches with signed ``in_text`` and ``in_sentence`` weights.

        The two differ when a negator ends one sentence and the matched word starts the next.
        """

        def tokenize_sentence(sentence: Column, sentence_no: Column) -> Column:
            return F.transform(
                english_words(sentence),
                lambda word: F.struct(
                    sentence_no.alias("sentence_no"), word.alias("word")
                ),
            )

        def lag_column(name: str) -> Column:
            return F.lag(name).over(Window.partitionBy(*key).orderBy("token_no"))

        def apply_negation(is_negated: Column) -> Column:
            return F.when(is_negated, -F.col("value")).otherwise(F.col("value"))

        tokens = F.flatten(F.transform("sentences_en", tokenize_sentence))
        words = explode_items(translated, key, tokens, "token").select("*", "token.*")
        matches = self._words.attach(words).where(
            is_first_item("token") | F.col("is_negator").isNotNull()
        )
        follows_negator = lag_column("is_negator") & (
            lag_column("token_no") == F.col("token_no") - 1
        )
        same_sentence = lag_column("sentence_no") == F.col("sentence_no")
        return matches.withColumns(
            {
                "in_text": apply_negation(follows_negator),
                "in_sentence": apply_negation(follows_negator & same_sentence),
            }
        )


def mentions(prefix: str) -> Column:
    """Return whether a scored review mentions the aspect with the given column prefix."""
    return F.col(f"{prefix}_mentions") > 0


def mentioning(
    review_terms: DataFrame,
    aspect: str,
    translated: DataFrame,
    key: Sequence[str] = REVIEW_KEY,
) -> DataFrame:
    """Return the keys of rows whose ``text_en`` contains a term for ``aspect``, without scoring."""
    aspect_terms = review_terms.where(
        (F.col("kind") == "aspect") & (F.col("topic") == aspect)
    )
    term_lookup = LookupTable(
        aspect_terms.select(ascii_lower(F.col("term")).alias("word")), ["word"]
    )
    words = translated.select(
        *key, F.explode(english_words(F.col("text_en"))).alias("word")
    )
    return term_lookup.attach(words, "left_semi").select(*key).distinct()


def _aspect_sentiment_label(prefix: str) -> Column:
    score = f"if(is_{prefix}, coalesce(in_sentence, 0), NULL)"
    return F.expr(f"""CASE WHEN max({score}) IS NULL THEN 'not mentioned'
                 WHEN max({score}) > 0 AND min({score}) < 0 THEN 'mixed'
                 WHEN max({score}) > 0 THEN 'positive'
                 WHEN min({score}) < 0 THEN 'negative'
                 ELSE 'neutral' END""")

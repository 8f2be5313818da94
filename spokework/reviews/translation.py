"""Sentence-level review translation using a translation memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.functions.text import format_prompt, sentences
from spokework.operators.inference import Model, call_model
from spokework.operators.lookup import LookupTable
from spokework.operators.nesting import aggregate_items, explode_items
from spokework.operators.ranking import top_k_per_group
from spokework.reviews.topics import REVIEW_KEY

_TRANSLATION_PROMPT = (
    "Translate from {0} to {1}. Reply with the translation only.\n\n{2}"
)


class Translator:
    """Translates one language pair using the latest translation memory entry for each sentence."""

    def __init__(
        self, translations: DataFrame, src: str = "ja", dst: str = "en"
    ) -> None:
        candidates = translations.where(
            (F.col("src") == src)
            & (F.col("dst") == dst)
            & F.col("target_text").isNotNull()
        )
        sort_order = [F.desc("updated_at"), F.asc("target_text")]
        latest = top_k_per_group(candidates, ["source_text"], 1, *sort_order)
        translation_memory = latest.select(
            F.col("source_text").alias("sentence"), "target_text"
        )
        self._memory = LookupTable(translation_memory, ["sentence"])

    def translate(
        self, reviews: DataFrame, key: Sequence[str] = REVIEW_KEY
    ) -> DataFrame:
        """Add ``text_en`` and the ``sentences_en`` array, both null for a null ``review_text``.

        Sentences with no translation are left unchanged and listed in ``missed_sentences``.
        """
        sentence = F.col("sentence")
        target_text = F.col("target_text")
        exploded = explode_items(
            reviews, key, sentences(F.col("review_text")), "sentence"
        )
        segment = F.struct(
            "sentence_no",
            F.coalesce(target_text, sentence).alias("text"),
            target_text.isNull().alias("is_missed"),
        )
        segments = F.sort_array(F.collect_list(F.when(sentence.isNotNull(), segment)))
        translated_sentences = F.when(
            F.col("review_text").isNotNull(), F.col("parts.text")
        )
        return aggregate_items(
            self._memory.attach(exploded), reviews, key, parts=segments
        ).select(
            *reviews.columns,
            F.array_join(translated_sentences, " ").alias("text_en"),
            translated_sentences.alias("sentences_en"),
            F.filter("parts", lambda segment: segment["is_missed"])["text"].alias(
                "missed_sentences"
            ),
        )


def untranslated(translated: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each distinct untranslated sentence (``source_text``)."""
    missed_sentences = translated.select(
        F.explode("missed_sentences").alias("source_text")
    )
    return missed_sentences.groupBy("source_text").agg(
        F.count("*").alias("occurrences")
    )


def translate_with_model(
    missed_sentences: DataFrame, model: Model, src: str = "ja", dst: str = "en"
) -> DataFrame:
    """Translate each ``source_text`` with a model and return new translation memory rows."""
    prompt = format_prompt(
        _TRANSLATION_PROMPT, F.lit(src), F.lit(dst), F.col("source_text")
    )
    return (
        call_model(missed_sentences, prompt, model)
        .where(F.col("error").isNull())
        .select(
            "source_text",
            F.lit(src).alias("src"),
            F.lit(dst).alias("dst"),
            F.col("response").alias("target_text"),
            F.localtimestamp().alias("updated_at"),
        )
    )

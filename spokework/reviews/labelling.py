"""Category and sentiment labelling with caller-supplied models, labels and aspects."""

import json
import math
from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.operators.inference import Model, call_model

# The labels a sentiment model may return for an aspect.
SENTIMENT_LABELS = ("positive", "negative", "mixed", "neutral", "not mentioned")


def label_texts(
    texts: DataFrame,
    classifier: Model,
    labels: Sequence[str],
    sentiment_model: Model,
    aspects: Sequence[str],
    cache_dir: str | None = None,
) -> DataFrame:
    """Add ``status``, ``category``, ``sentiment_score``, ``aspect_sentiments`` and ``error``.

    The classifier receives a batch of ``review_text`` and the labels, and returns one label per
    text. The sentiment model receives a batch of ``text_en`` and the aspects. For each text, it
    returns a score and one of ``SENTIMENT_LABELS`` per aspect; these labels are joined with ``|``.

    A failed call or invalid response nulls only that model's columns for the row, and sets the
    status to ``failed`` instead of ``ok``. Rows with null text get the status ``skipped``.
    """

    def validate_label(label: Any) -> str:
        if label not in labels:
            raise ValueError(f"{label!r} is not among the labels")
        return label

    def parse_sentiment(response: Any) -> dict:
        score, aspect_labels = response
        if (
            not math.isfinite(score)
            or len(aspect_labels) != len(aspects)
            or {*aspect_labels} - {*SENTIMENT_LABELS}
        ):
            raise ValueError(
                f"{response!r} is not a score with a verdict for each aspect"
            )
        return {"score": float(score), "verdicts": "|".join(aspect_labels)}

    classified = call_model(
        texts,
        F.col("review_text"),
        _bind_choices(classifier, labels),
        accept=validate_label,
        memo_folder=cache_dir and f"{cache_dir}/categories",
    ).withColumnsRenamed({"response": "category", "error": "category_error"})
    scored = call_model(
        classified,
        F.col("text_en"),
        _bind_choices(sentiment_model, aspects),
        response_type="struct<score: double, verdicts: string>",
        accept=parse_sentiment,
        memo_folder=cache_dir and f"{cache_dir}/sentiments",
    )
    error = F.nullif(F.concat_ws("; ", "category_error", "error"), F.lit(""))
    status = F.when(F.col("review_text").isNull(), "skipped").when(error.isNull(), "ok")
    return scored.select(
        *texts.columns,
        status.otherwise("failed").alias("status"),
        "category",
        F.col("response.score").alias("sentiment_score"),
        F.col("response.verdicts").alias("aspect_sentiments"),
        error.alias("error"),
    )


def make_stub_classifier(max_text_length: int = 200) -> Model:
    """Create a stub for dry runs that returns a valid or invalid label based on text length."""

    def predict(texts: list[str], labels: list[str]) -> list[str]:
        choices = [*labels, "spam"]
        return [
            choices[length % len(choices)]
            for length in _get_text_lengths(texts, max_text_length)
        ]

    return Model("stand_in", predict)


def make_stub_sentiment_model(max_text_length: int = 200) -> Model:
    """Create a stub for dry runs that derives the score and aspect labels from text length."""

    def predict(texts: list[str], aspects: list[str]) -> list[tuple[float, list[str]]]:
        return [
            (
                length % 21 / 10 - 1,
                [SENTIMENT_LABELS[(length + i) % 5] for i in range(len(aspects))],
            )
            for length in _get_text_lengths(texts, max_text_length)
        ]

    return Model("stand_in", predict)


def _get_text_lengths(texts: list[str], max_length: int) -> list[int]:
    if max(map(len, texts)) > max_length:
        raise ValueError(f"text of more than {max_length} characters")
    return list(map(len, texts))


def _bind_choices(model: Model, choices: Sequence[str]) -> Model:
    """Bind ``choices`` to the model, adding them to its name so they are part of the cache key."""
    name = f"{model.name} {json.dumps(list(choices))}"
    return replace(
        model, name=name, call=lambda texts: model.call(texts, list(choices))
    )

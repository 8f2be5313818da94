"""Streaming jobs that process CDC events, reviews and questions as they arrive."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokework.history.replica import Replica
from spokework.operators.inference import Model
from spokework.reviews.enrichment import ReviewEnricher
from spokework.search.answers import SHORT_SYSTEM_PROMPT, answer_questions
from spokework.search.vectors import VectorCorpus
from spokework.sources.snapshots import SnapshotStore
from spokework.streaming.runner import ONE_MINUTE, start_foreach_batch, start_publishing


def start_cdc_merge(
    changes_df: DataFrame,
    folder: str,
    key_cols: Sequence[str],
    freshness: timedelta | None = ONE_MINUTE,
) -> StreamingQuery:
    """Merge a CDC stream into the ``Replica`` in ``folder``. Batch retries are idempotent."""
    replica = Replica(changes_df.sparkSession, folder, key_cols)
    return start_foreach_batch(
        changes_df, folder, lambda batch_df, _: replica.merge(batch_df), freshness
    )


def start_review_enrichment(
    reviews_df: DataFrame,
    enricher: ReviewEnricher,
    folder: str,
    freshness: timedelta | None = ONE_MINUTE,
) -> StreamingQuery:
    """Translate, classify and score each review, then append it to the table in ``folder``."""
    store = SnapshotStore(reviews_df.sparkSession, folder)
    enrichment_cols = ["text_en", "category", "sentiment_score", "mentions_pricing"]

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = enricher.enrich(batch_df, enrichment_cols)
        store.write(
            enriched_df.select("review_id", "review_date", *enrichment_cols), batch_id
        )

    return start_publishing(reviews_df, store, publish_batch, freshness)


def start_question_answering(
    questions_df: DataFrame,
    corpus: VectorCorpus,
    model: Model,
    folder: str,
    freshness: timedelta | None = ONE_MINUTE,
    system_prompt: str = SHORT_SYSTEM_PROMPT,
) -> StreamingQuery:
    """Answer each question from a static corpus and append the result to the log in ``folder``.

    A retried batch reuses its cached model responses to avoid paying for the same calls twice.
    """
    store = SnapshotStore(questions_df.sparkSession, folder)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        cache_dir = f"{store.folder}/_replies/{batch_id}"
        store.write(
            answer_questions(
                batch_df, corpus, model, system_prompt, memo_folder=cache_dir
            ),
            batch_id,
        )

    return start_publishing(questions_df, store, publish_batch, freshness)
